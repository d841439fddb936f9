-- needs: expense_star
SELECT entity_id, count(*)::BIGINT AS lines, CAST(sum(amount) AS DECIMAL(25, 2)) AS total
FROM valid_lines WHERE entity_id NOT IN (SELECT entity_id FROM registry)
GROUP BY entity_id
