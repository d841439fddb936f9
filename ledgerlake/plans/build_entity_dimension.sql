-- needs: expense_star
SELECT entity_id, tax_id, legal_name, modality, state FROM dimension
