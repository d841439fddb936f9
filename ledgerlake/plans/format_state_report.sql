-- needs: expense_star
SELECT legal_name, state, total,
       CASE WHEN total < 0 THEN '-' ELSE '' END || 'R$ ' || translate(format('{:,.2f}', abs(total)), ',.', '.,') AS total_brl,
       substr(legal_name, 1, 20) || '...' AS short_name
FROM (SELECT legal_name, state, CAST(sum(coalesce(amount, 0)) AS DECIMAL(25, 2)) AS total
      FROM enriched GROUP BY legal_name, state)
