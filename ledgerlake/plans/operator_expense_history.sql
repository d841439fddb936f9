-- needs: expense_star
SELECT id, year, quarter, amount FROM fact WHERE entity_id = '300117'
