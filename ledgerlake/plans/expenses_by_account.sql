-- needs: expense_star
, judged AS (
    SELECT trim(account) AS account FROM lines
    WHERE has_description AND account IS NOT NULL AND trim(account) <> '' AND description IS NOT NULL
    GROUP BY trim(account)
    HAVING 2 * count(*) FILTER (upper(description) LIKE '%EVENTO%' OR upper(description) LIKE '%SINISTRO%' OR upper(description) LIKE '%DESPESA%') < count(*)
), spent AS (
    SELECT nullif(trim(account), '') AS account, year, quarter, repaired, amount, nullif(trim(description), '') AS description
    FROM keyed WHERE repaired IS NOT NULL
      AND (has_description OR account IS NULL OR trim(account) NOT IN (SELECT account FROM judged))
), usual AS (
    SELECT account, description FROM (SELECT account, description, count(*) AS n FROM spent WHERE description IS NOT NULL GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY account ORDER BY n DESC, description) = 1
)
SELECT s.account, year, quarter, any_value(u.description) AS description, count(*)::BIGINT AS lines,
       count(DISTINCT repaired)::BIGINT AS operators, sum(amount)::DECIMAL(25, 2) AS total
FROM spent s LEFT JOIN usual u ON s.account IS NOT DISTINCT FROM u.account
GROUP BY s.account, year, quarter
