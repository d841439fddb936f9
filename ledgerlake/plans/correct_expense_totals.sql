-- needs: expense_star
, judged AS (
    SELECT trim(account) AS account FROM lines
    WHERE has_description AND account IS NOT NULL AND trim(account) <> '' AND description IS NOT NULL
    GROUP BY trim(account)
    HAVING 2 * count(*) FILTER (upper(description) LIKE '%EVENTO%' OR upper(description) LIKE '%SINISTRO%' OR upper(description) LIKE '%DESPESA%') < count(*)
), single AS (
    SELECT source_file, repaired AS entity_id, year, quarter, amount, nullif(trim(account), '') AS account,
           has_description OR account IS NULL OR trim(account) NOT IN (SELECT account FROM judged) AS expense,
           CASE WHEN amount IS NOT NULL AND regexp_full_match(trim(amount_text), '[+-]?[0-9]+\.[0-9]{1,2}')
                THEN TRY_CAST(trim(amount_text) AS DECIMAL(25, 2)) ELSE amount END AS point_amount
    FROM keyed WHERE repaired IS NOT NULL
), marked AS (
    SELECT *, NOT EXISTS (SELECT 1 FROM (SELECT DISTINCT source_file, entity_id, account FROM single WHERE expense) b
                          WHERE b.source_file = a.source_file AND b.entity_id = a.entity_id
                            AND length(b.account) > length(a.account) AND starts_with(b.account, a.account)) AS detail
    FROM single a
), reported AS (
    SELECT entity_id, year, quarter, CAST(sum(amount) AS DECIMAL(25, 2)) AS reported_total
    FROM enriched GROUP BY ALL
)
SELECT entity_id, year, quarter, any_value(reported_total) AS reported_total,
       CAST(sum(amount) AS DECIMAL(25, 2)) AS single_total,
       CAST(sum(amount) FILTER (expense) AS DECIMAL(25, 2)) AS expense_total,
       CAST(sum(point_amount) FILTER (expense) AS DECIMAL(25, 2)) AS point_total,
       CAST(sum(point_amount) FILTER (expense AND detail) AS DECIMAL(25, 2)) AS detail_total
FROM marked JOIN reported USING (entity_id, year, quarter) GROUP BY entity_id, year, quarter
