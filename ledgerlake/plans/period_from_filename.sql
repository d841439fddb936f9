WITH names AS (
    SELECT source_file FROM filing_headers
    UNION
    SELECT regexp_extract(path, '([^/]*)$', 1) FROM ledger_archives WHERE path LIKE '%.zip'
)
SELECT source_file,
       CASE WHEN regexp_full_match(split_part(source_file, '_', 1), '[+-]?[0-9]+')
            THEN TRY_CAST(split_part(source_file, '_', 1) AS INTEGER) END AS year,
       CASE WHEN regexp_full_match(regexp_replace(split_part(source_file, '_', 2), '[TQ]', '', 'g'), '[+-]?[0-9]+')
            THEN TRY_CAST(regexp_replace(split_part(source_file, '_', 2), '[TQ]', '', 'g') AS INTEGER) END AS quarter
FROM names
