-- needs: expense_star
SELECT row_number() OVER (ORDER BY entity_id)::BIGINT AS position, entity_id, tax_id, legal_name, modality, state
FROM dimension
QUALIFY position BETWEEN 1 AND 10
