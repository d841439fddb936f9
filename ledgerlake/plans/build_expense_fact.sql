-- needs: expense_star
SELECT id, entity_id, year, quarter, amount, description FROM fact
