-- needs: expense_star
SELECT row_number() OVER (ORDER BY amount DESC NULLS LAST, id)::INTEGER AS rank, id, legal_name, amount
FROM named_fact
QUALIFY rank <= 3
