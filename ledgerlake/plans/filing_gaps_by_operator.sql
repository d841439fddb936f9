-- needs: expense_star
, periods AS (
    SELECT year, quarter, row_number() OVER (ORDER BY year, quarter) AS n FROM (SELECT DISTINCT year, quarter FROM valid_lines)
), operators AS (
    SELECT entity_id FROM valid_lines UNION SELECT entity_id FROM registry
), filed AS (
    SELECT DISTINCT entity_id, n FROM valid_lines JOIN periods USING (year, quarter)
), missed AS (
    SELECT entity_id, n, n - row_number() OVER (PARTITION BY entity_id ORDER BY n) AS run
    FROM operators CROSS JOIN periods ANTI JOIN filed USING (entity_id, n)
), names AS (
    SELECT entity_id, legal_name FROM registry
    QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY legal_name NULLS LAST, tax_id NULLS LAST, modality NULLS LAST, state NULLS LAST) = 1
), runs AS (
    SELECT entity_id, min(n) AS low, max(n) AS high, count(*) AS missed_periods FROM missed GROUP BY entity_id, run
)
SELECT entity_id, coalesce(legal_name, 'DESCONHECIDO') AS legal_name, a.year AS from_year, a.quarter AS from_quarter,
       b.year AS to_year, b.quarter AS to_quarter, missed_periods,
       (SELECT count(*) FROM filed f WHERE f.entity_id = runs.entity_id) AS filed_periods
FROM runs JOIN periods a ON a.n = low JOIN periods b ON b.n = high LEFT JOIN names USING (entity_id)
