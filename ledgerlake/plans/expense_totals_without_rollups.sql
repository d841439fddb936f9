-- needs: expense_star
, accounts AS (
    SELECT source_file, repaired AS entity_id, year, quarter, amount, nullif(trim(account), '') AS account
    FROM keyed WHERE repaired IS NOT NULL
), marked AS (
    SELECT *, EXISTS (SELECT 1 FROM (SELECT DISTINCT source_file, entity_id, account FROM accounts) b
                      WHERE b.source_file = a.source_file AND b.entity_id = a.entity_id
                        AND length(b.account) > length(a.account) AND starts_with(b.account, a.account)) AS summary
    FROM accounts a
)
SELECT entity_id, year, quarter, count(*) AS lines, sum(amount)::DECIMAL(25, 2) AS total,
       count(*) FILTER (NOT summary) AS detail_lines, (sum(amount) FILTER (NOT summary))::DECIMAL(25, 2) AS detail_total
FROM marked GROUP BY ALL
