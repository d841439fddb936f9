-- needs: expense_star
SELECT entity_id, tax_id, legal_name, modality, state FROM dimension
WHERE lower(legal_name) LIKE '%' || replace(lower('saúde'), '\', '\\') || '%' ESCAPE '\'
   OR lower(tax_id) LIKE '%' || replace(lower('saúde'), '\', '\\') || '%' ESCAPE '\'
