-- needs: expense_star
-- Exact distinct keys; the estimate must agree below 100 and within 5% above.
SELECT year, quarter, count(DISTINCT entity_id)::BIGINT AS filers FROM valid_lines GROUP BY year, quarter
