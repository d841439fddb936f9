-- needs: expense_star
, totals AS (
    SELECT entity_id, year, quarter, CAST(sum(amount) AS DECIMAL(25, 2)) AS total FROM fact GROUP BY entity_id, year, quarter
)
SELECT t.entity_id, t.year, t.quarter, t.total, p.total AS previous_total, y.total AS year_ago_total,
       100 * CAST(t.total - p.total AS DOUBLE) / nullif(abs(CAST(p.total AS DOUBLE)), 0) AS change_pct,
       100 * CAST(t.total - y.total AS DOUBLE) / nullif(abs(CAST(y.total AS DOUBLE)), 0) AS year_change_pct
FROM totals t
LEFT JOIN totals p ON p.entity_id = t.entity_id AND 4 * p.year + p.quarter = 4 * t.year + t.quarter - 1
LEFT JOIN totals y ON y.entity_id = t.entity_id AND y.year = t.year - 1 AND y.quarter = t.quarter
