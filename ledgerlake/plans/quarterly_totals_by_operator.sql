-- needs: expense_star
SELECT entity_id, year, quarter, count(*)::BIGINT AS lines, CAST(sum(amount) AS DECIMAL(25, 2)) AS total
FROM fact GROUP BY entity_id, year, quarter
