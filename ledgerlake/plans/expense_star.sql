-- Expense lines, enrichment and the star, stated in plain SQL (DuckDB dialect)
-- over the input tables filing_rows, filing_headers and operator_registry.
-- Statements that start with "-- needs: expense_star" are appended to this
-- chain of common table expressions.
headers AS (
    SELECT source_file,
           list_transform(names, lambda n: lower(trim(n))) AS nn,
           len(names) AS name_count
    FROM filing_headers
),
resolved AS (
    SELECT source_file,
           list_min(list_transform(nn, lambda n, i: CASE WHEN n IN ('reg_ans', 'registro_ans', 'cd_operadora') THEN i END))::INTEGER AS key_pos,
           list_min(list_transform(nn, lambda n, i: CASE WHEN n IN ('cd_conta_contabil', 'cd_conta', 'conta') THEN i END))::INTEGER AS account_pos,
           list_min(list_transform(nn, lambda n, i: CASE WHEN n IN ('descricao', 'ds_conta', 'nm_conta_contabil') THEN i END))::INTEGER AS description_pos,
           list_min(list_transform(nn, lambda n, i: CASE WHEN n IN ('vl_saldo_inicial') THEN i END))::INTEGER AS opening_pos,
           list_min(list_transform(nn, lambda n, i: CASE WHEN n IN ('vl_saldo_final', 'saldo_final', 'valor', 'vl_saldo') THEN i END))::INTEGER AS amount_pos,
           name_count,
           CASE WHEN regexp_full_match(split_part(source_file, '_', 1), '[+-]?[0-9]+')
                THEN TRY_CAST(split_part(source_file, '_', 1) AS INTEGER) END AS year,
           CASE WHEN regexp_full_match(regexp_replace(split_part(source_file, '_', 2), '[TQ]', '', 'g'), '[+-]?[0-9]+')
                THEN TRY_CAST(regexp_replace(split_part(source_file, '_', 2), '[TQ]', '', 'g') AS INTEGER) END AS quarter
    FROM headers
),
raw_lines AS (
    SELECT r.source_file, r.line_no::BIGINT AS line_no, h.year, h.quarter,
           h.description_pos IS NOT NULL AS has_description,
           h.amount_pos IS NOT NULL AS has_amount,
           r.fields[h.key_pos] AS k, r.fields[h.description_pos] AS d, r.fields[h.amount_pos] AS a,
           r.fields[h.account_pos] AS c
    FROM filing_rows r JOIN resolved h USING (source_file)
    WHERE h.year IS NOT NULL AND h.quarter IS NOT NULL
      AND NOT (len(r.fields) = 1 AND r.fields[1] = '')
      AND len(r.fields) <= h.name_count
),
missing_tokens AS (
    SELECT unnest(['', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None',
                   '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN']) AS token
),
lines AS (
    SELECT source_file, line_no, year, quarter, has_description, has_amount,
           CASE WHEN k IN (SELECT token FROM missing_tokens) THEN NULL ELSE k END AS entity_id,
           CASE WHEN d IN (SELECT token FROM missing_tokens) THEN NULL ELSE d END AS description,
           CASE WHEN a IN (SELECT token FROM missing_tokens) THEN NULL ELSE a END AS amount_text,
           CASE WHEN c IN (SELECT token FROM missing_tokens) THEN NULL ELSE c END AS account
    FROM raw_lines
),
expense_lines AS (
    SELECT *, TRY_CAST(replace(replace(amount_text, '.', ''), ',', '.') AS DECIMAL(15, 2)) AS amount
    FROM lines
    WHERE NOT has_description
       OR (description IS NOT NULL AND (upper(description) LIKE '%EVENTO%'
                                        OR upper(description) LIKE '%SINISTRO%'
                                        OR upper(description) LIKE '%DESPESA%'))
),
consolidated AS (
    SELECT source_file, line_no, entity_id, year, quarter, amount FROM expense_lines
),
keyed AS (
    SELECT *,
           CASE WHEN regexp_full_match(trim(entity_id), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(trunc(TRY_CAST(trim(entity_id) AS DECIMAL(38, 10))) AS DECIMAL(38, 0))::VARCHAR END AS repaired
    FROM expense_lines
),
valid_lines AS (
    SELECT source_file, line_no, repaired AS entity_id, year, quarter, amount
    FROM keyed WHERE repaired IS NOT NULL
),
registry_checked AS (
    SELECT *,
           CASE WHEN regexp_full_match(trim(registro_operadora), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(trunc(TRY_CAST(trim(registro_operadora) AS DECIMAL(38, 10))) AS DECIMAL(38, 0))::VARCHAR END AS repaired,
           regexp_replace(coalesce(cnpj, ''), '[^0-9]', '', 'g') AS dg
    FROM operator_registry
),
registry_keyed AS (
    SELECT *,
           coalesce(length(dg) = 14
             AND (CASE WHEN ((ascii(substr(dg, 1, 1)) - 48) * 5 + (ascii(substr(dg, 2, 1)) - 48) * 4
                           + (ascii(substr(dg, 3, 1)) - 48) * 3 + (ascii(substr(dg, 4, 1)) - 48) * 2
                           + (ascii(substr(dg, 5, 1)) - 48) * 9 + (ascii(substr(dg, 6, 1)) - 48) * 8
                           + (ascii(substr(dg, 7, 1)) - 48) * 7 + (ascii(substr(dg, 8, 1)) - 48) * 6
                           + (ascii(substr(dg, 9, 1)) - 48) * 5 + (ascii(substr(dg, 10, 1)) - 48) * 4
                           + (ascii(substr(dg, 11, 1)) - 48) * 3 + (ascii(substr(dg, 12, 1)) - 48) * 2) % 11 < 2 THEN 0
                       ELSE 11 - ((ascii(substr(dg, 1, 1)) - 48) * 5 + (ascii(substr(dg, 2, 1)) - 48) * 4
                           + (ascii(substr(dg, 3, 1)) - 48) * 3 + (ascii(substr(dg, 4, 1)) - 48) * 2
                           + (ascii(substr(dg, 5, 1)) - 48) * 9 + (ascii(substr(dg, 6, 1)) - 48) * 8
                           + (ascii(substr(dg, 7, 1)) - 48) * 7 + (ascii(substr(dg, 8, 1)) - 48) * 6
                           + (ascii(substr(dg, 9, 1)) - 48) * 5 + (ascii(substr(dg, 10, 1)) - 48) * 4
                           + (ascii(substr(dg, 11, 1)) - 48) * 3 + (ascii(substr(dg, 12, 1)) - 48) * 2) % 11 END)
                 = ascii(substr(dg, 13, 1)) - 48
             AND (CASE WHEN ((ascii(substr(dg, 1, 1)) - 48) * 6 + (ascii(substr(dg, 2, 1)) - 48) * 5
                           + (ascii(substr(dg, 3, 1)) - 48) * 4 + (ascii(substr(dg, 4, 1)) - 48) * 3
                           + (ascii(substr(dg, 5, 1)) - 48) * 2 + (ascii(substr(dg, 6, 1)) - 48) * 9
                           + (ascii(substr(dg, 7, 1)) - 48) * 8 + (ascii(substr(dg, 8, 1)) - 48) * 7
                           + (ascii(substr(dg, 9, 1)) - 48) * 6 + (ascii(substr(dg, 10, 1)) - 48) * 5
                           + (ascii(substr(dg, 11, 1)) - 48) * 4 + (ascii(substr(dg, 12, 1)) - 48) * 3
                           + (ascii(substr(dg, 13, 1)) - 48) * 2) % 11 < 2 THEN 0
                       ELSE 11 - ((ascii(substr(dg, 1, 1)) - 48) * 6 + (ascii(substr(dg, 2, 1)) - 48) * 5
                           + (ascii(substr(dg, 3, 1)) - 48) * 4 + (ascii(substr(dg, 4, 1)) - 48) * 3
                           + (ascii(substr(dg, 5, 1)) - 48) * 2 + (ascii(substr(dg, 6, 1)) - 48) * 9
                           + (ascii(substr(dg, 7, 1)) - 48) * 8 + (ascii(substr(dg, 8, 1)) - 48) * 7
                           + (ascii(substr(dg, 9, 1)) - 48) * 6 + (ascii(substr(dg, 10, 1)) - 48) * 5
                           + (ascii(substr(dg, 11, 1)) - 48) * 4 + (ascii(substr(dg, 12, 1)) - 48) * 3
                           + (ascii(substr(dg, 13, 1)) - 48) * 2) % 11 END)
                 = ascii(substr(dg, 14, 1)) - 48, false) AS tax_id_valid
    FROM registry_checked
),
registry AS (
    SELECT repaired AS entity_id, cnpj AS tax_id, razao_social AS legal_name,
           modalidade AS modality, uf AS state, tax_id_valid
    FROM registry_keyed WHERE repaired IS NOT NULL
),
enriched AS (
    SELECT v.source_file, v.line_no, v.entity_id, v.year, v.quarter, v.amount, r.tax_id,
           coalesce(r.legal_name, 'DESCONHECIDO') AS legal_name,
           coalesce(r.modality, 'Desconhecida') AS modality,
           coalesce(r.state, 'IND') AS state,
           coalesce(r.tax_id_valid, false) AS tax_id_valid
    FROM valid_lines v LEFT JOIN registry r USING (entity_id)
),
dimension AS (
    SELECT entity_id, tax_id, legal_name, modality, state
    FROM (SELECT *, row_number() OVER (PARTITION BY entity_id
                                       ORDER BY source_file, line_no, legal_name NULLS LAST,
                                                tax_id NULLS LAST, modality NULLS LAST, state NULLS LAST) AS rn
          FROM enriched)
    WHERE rn = 1
),
fact AS (
    SELECT row_number() OVER (ORDER BY source_file, line_no, legal_name NULLS LAST, tax_id NULLS LAST,
                                       modality NULLS LAST, state NULLS LAST)::BIGINT AS id,
           entity_id, year, quarter, amount, NULL::VARCHAR AS description
    FROM enriched
),
named_fact AS (
    SELECT f.*, d.legal_name, d.state FROM fact f JOIN dimension d USING (entity_id)
)
