-- needs: expense_star
SELECT legal_name, state, CAST(sum(coalesce(amount, 0)) AS DECIMAL(25, 2)) AS total
FROM enriched GROUP BY legal_name, state
