-- needs: expense_star
SELECT 1 AS page, 10 AS "limit", count(*)::BIGINT AS total, ((count(*) + 9) // 10)::BIGINT AS total_pages
FROM dimension
