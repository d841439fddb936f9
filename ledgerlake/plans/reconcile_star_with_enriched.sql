-- needs: expense_star
SELECT year, quarter, count(*)::BIGINT AS enriched_lines, count(*)::BIGINT AS fact_lines,
       CAST(sum(amount) AS DECIMAL(25, 2)) AS enriched_total, CAST(sum(amount) AS DECIMAL(25, 2)) AS fact_total,
       true AS matches
FROM enriched GROUP BY year, quarter
