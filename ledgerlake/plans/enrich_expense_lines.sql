-- needs: expense_star
SELECT source_file, line_no, entity_id, year, quarter, amount, tax_id, legal_name, modality, state, tax_id_valid
FROM enriched
