-- needs: expense_star
SELECT 'entities' AS table_name, count(*)::BIGINT AS row_count FROM dimension
UNION ALL
SELECT 'expenses', count(*)::BIGINT FROM fact
