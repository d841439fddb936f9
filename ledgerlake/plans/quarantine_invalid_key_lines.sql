-- needs: expense_star
SELECT source_file, line_no, entity_id AS raw_key FROM keyed WHERE repaired IS NULL
