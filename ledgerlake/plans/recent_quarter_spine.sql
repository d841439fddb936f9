WITH runs AS (
    SELECT run_id, as_of, coalesce(quarters, 3) AS n, coalesce(include_current, false) AS cur
    FROM harvest_runs
), lags AS (
    SELECT run_id, as_of, unnest(CASE WHEN n > 0 THEN CASE WHEN cur THEN range(0, n) ELSE range(1, n + 1) END
                                      ELSE [] END) AS lag
    FROM runs
), months AS (
    SELECT run_id, lag, year(as_of) * 12 + month(as_of) - 1 - 3 * lag AS m FROM lags
)
SELECT run_id, lag::INTEGER AS lag, floor(m / 12)::INTEGER AS year, ((m % 12 + 12) % 12 // 3 + 1)::INTEGER AS quarter,
       floor(m / 12)::INTEGER::VARCHAR || '/Q' || ((m % 12 + 12) % 12 // 3 + 1)::VARCHAR AS label
FROM months
