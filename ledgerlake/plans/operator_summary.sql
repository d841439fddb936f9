-- needs: expense_star
SELECT d.entity_id, d.legal_name, d.state, count(f.id)::BIGINT AS lines,
       CAST(sum(f.amount) AS DECIMAL(25, 2)) AS total,
       CASE WHEN count(f.amount) > 0 THEN CAST(sum(f.amount) AS DOUBLE) / count(f.amount) END AS mean_amount,
       max({'y': f.year, 'q': f.quarter}).y AS latest_year,
       max({'y': f.year, 'q': f.quarter}).q AS latest_quarter
FROM dimension d LEFT JOIN fact f USING (entity_id)
GROUP BY d.entity_id, d.legal_name, d.state
