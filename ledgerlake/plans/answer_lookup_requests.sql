-- needs: expense_star
, req AS (
    SELECT request_id, regexp_replace(args.ident, '[./-]', '', 'g') AS ident
    FROM api_requests
    WHERE route = '/api/operadoras/<cnpj_ou_registro>' AND args.ident IS NOT NULL
)
SELECT r.request_id, d.entity_id, d.tax_id, d.legal_name, d.modality, d.state
FROM req r JOIN dimension d
  ON r.ident <> '' AND (d.entity_id = r.ident OR regexp_replace(coalesce(d.tax_id, ''), '[^0-9]', '', 'g') = r.ident)
QUALIFY row_number() OVER (PARTITION BY r.request_id ORDER BY d.entity_id) = 1
