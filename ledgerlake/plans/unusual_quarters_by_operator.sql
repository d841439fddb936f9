-- needs: expense_star
, totals AS (
    SELECT entity_id, year, quarter, sum(amount)::DECIMAL(25, 2) AS total FROM fact GROUP BY entity_id, year, quarter HAVING sum(amount) IS NOT NULL
), centred AS (
    SELECT *, median(total::DOUBLE) OVER (PARTITION BY entity_id) AS median_total FROM totals
), spread AS (
    SELECT *, median(abs(total::DOUBLE - median_total)) OVER (PARTITION BY entity_id) AS spread FROM centred
), scored AS (
    SELECT *, CASE WHEN spread <> 0 THEN 0.6745::DOUBLE * (total::DOUBLE - median_total) / spread END AS score FROM spread
)
SELECT entity_id, year, quarter, total, median_total, spread, score,
       CASE WHEN spread = 0 THEN total::DOUBLE <> median_total ELSE abs(score) > 3.5 END AS unusual
FROM scored
