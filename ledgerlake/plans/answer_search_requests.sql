-- needs: expense_star
, req AS (
    SELECT request_id, coalesce(args.term, '') AS term,
           CASE WHEN args.page IS NULL THEN 1 ELSE TRY_CAST(regexp_replace(trim(args.page), '^\+', '') AS DECIMAL(38, 0)) END AS page,
           CASE WHEN args.page_limit IS NULL THEN 10 ELSE TRY_CAST(regexp_replace(trim(args.page_limit), '^\+', '') AS DECIMAL(38, 0)) END AS lim
    FROM api_requests
    WHERE route = '/api/operadoras'
      AND (args.page IS NULL OR (regexp_full_match(trim(args.page), '\+?[0-9]+') AND regexp_replace(trim(args.page), '^\+?0*', '') <> ''))
      AND (args.page_limit IS NULL OR (regexp_full_match(trim(args.page_limit), '\+?[0-9]+') AND regexp_replace(trim(args.page_limit), '^\+?0*', '') <> ''))
), terms AS (SELECT DISTINCT term FROM req),
matched AS (
    SELECT t.term, d.entity_id, d.legal_name,
           row_number() OVER (PARTITION BY t.term ORDER BY d.entity_id) AS position
    FROM terms t JOIN dimension d
      ON t.term = ''
      OR lower(d.legal_name) LIKE '%' || replace(lower(t.term), '\', '\\') || '%' ESCAPE '\'
      OR lower(d.tax_id) LIKE '%' || replace(lower(t.term), '\', '\\') || '%' ESCAPE '\'
)
SELECT r.request_id, m.position::BIGINT AS position, m.entity_id, m.legal_name
FROM req r JOIN matched m ON m.term = r.term
WHERE m.position > (r.page - 1) * r.lim AND m.position <= r.page * r.lim
