-- needs: expense_star
SELECT state, CAST(sum(amount) AS DECIMAL(25, 2)) AS total
FROM named_fact WHERE year = (SELECT max(year) FROM fact)
GROUP BY state
