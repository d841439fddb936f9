-- needs: expense_star
SELECT source_file, line_no, entity_id, year, quarter, amount FROM consolidated
