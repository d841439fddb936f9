-- needs: expense_star
SELECT state, year, count(*)::BIGINT AS lines, CAST(sum(amount) AS DECIMAL(25, 2)) AS total
FROM named_fact GROUP BY state, year
