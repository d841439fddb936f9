-- needs: expense_star
SELECT entity_id, year, quarter, amount, tax_id, legal_name, modality, state, tax_id_valid FROM enriched
