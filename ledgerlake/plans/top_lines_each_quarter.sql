-- needs: expense_star
SELECT year, quarter,
       row_number() OVER (PARTITION BY year, quarter ORDER BY amount DESC NULLS LAST, id)::INTEGER AS rank,
       id, legal_name, amount
FROM named_fact
QUALIFY rank <= 10
