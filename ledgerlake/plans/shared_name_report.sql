-- needs: expense_star
SELECT legal_name, count(*)::BIGINT AS operators, list_sort(list(entity_id)) AS entity_ids
FROM dimension GROUP BY legal_name HAVING count(*) >= 2
