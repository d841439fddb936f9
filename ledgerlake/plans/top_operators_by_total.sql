-- needs: expense_star
SELECT CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, legal_name) AS INT) AS rank, legal_name, total
FROM (SELECT d.legal_name, CAST(sum(f.amount) AS DECIMAL(25, 2)) AS total
      FROM fact f JOIN dimension d USING (entity_id) GROUP BY d.legal_name)
QUALIFY rank <= 5
