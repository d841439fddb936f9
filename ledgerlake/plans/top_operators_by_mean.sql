-- needs: expense_star
SELECT row_number() OVER (ORDER BY mean_amount DESC NULLS LAST, legal_name)::INTEGER AS rank, legal_name, mean_amount
FROM (SELECT legal_name,
             CASE WHEN count(amount) > 0 THEN CAST(sum(amount) AS DOUBLE) / count(amount) END AS mean_amount
      FROM named_fact GROUP BY legal_name)
QUALIFY rank <= 5
