-- needs: expense_star
SELECT row_number() OVER (ORDER BY amount DESC NULLS LAST, id)::INTEGER AS rank, id, legal_name, amount
FROM named_fact
WHERE year = (SELECT max(year) FROM fact)
  AND quarter = (SELECT max(quarter) FROM fact WHERE year = (SELECT max(year) FROM fact))
QUALIFY rank <= 10
