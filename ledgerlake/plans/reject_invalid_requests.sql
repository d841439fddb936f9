WITH req AS (
    SELECT request_id,
           args.page IS NULL OR (regexp_full_match(trim(args.page), '\+?[0-9]+')
                                 AND regexp_replace(trim(args.page), '^\+?0*', '') <> '') AS page_ok,
           args.page_limit IS NULL OR (regexp_full_match(trim(args.page_limit), '\+?[0-9]+')
                                       AND regexp_replace(trim(args.page_limit), '^\+?0*', '') <> '') AS limit_ok
    FROM api_requests WHERE route = '/api/operadoras'
)
SELECT request_id, NOT page_ok AS bad_page, NOT limit_ok AS bad_limit FROM req
WHERE NOT page_ok OR NOT limit_ok
