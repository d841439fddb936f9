-- needs: expense_star
SELECT v.source_file, v.line_no, v.entity_id, v.year, v.quarter, v.amount, r.tax_id,
       coalesce(r.legal_name, 'DESCONHECIDO') AS legal_name,
       coalesce(r.modality, 'Desconhecida') AS modality,
       coalesce(r.state, 'IND') AS state,
       coalesce(r.tax_id_valid, false) AS tax_id_valid
FROM valid_lines v
LEFT JOIN (SELECT * FROM registry
           QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY legal_name NULLS LAST, tax_id NULLS LAST,
                                                             modality NULLS LAST, state NULLS LAST) = 1) r
USING (entity_id)
