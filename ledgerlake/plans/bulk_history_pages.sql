-- needs: expense_star
, asked AS (
    SELECT args.ident AS ident, count(*)::BIGINT AS requests FROM api_requests
    WHERE route = '/api/operadoras/<registro_ans>/despesas' AND args.ident IS NOT NULL
    GROUP BY args.ident
), placed AS (
    SELECT a.ident, a.requests, f.id, f.year, f.quarter, f.amount,
           row_number() OVER (PARTITION BY a.ident ORDER BY f.year DESC, f.quarter DESC, f.id) AS position,
           count(*) OVER (PARTITION BY a.ident) AS all_lines,
           translate(format('{:,.2f}', abs(coalesce(f.amount, 0))), ',.', '.,') AS money
    FROM asked a JOIN fact f ON f.entity_id = a.ident
)
SELECT ident, ((position - 1) // 10 + 1)::BIGINT AS page, ((any_value(all_lines) + 9) // 10)::BIGINT AS total_pages,
       any_value(requests) AS requests,
       list(struct_pack(position := position, id := id, year := year, quarter := quarter, amount := amount,
                        quarter_label := quarter || 'º',
                        amount_brl := CASE WHEN amount < 0 THEN '-' ELSE '' END || 'R$ ' || money) ORDER BY position) AS lines
FROM placed GROUP BY ident, page
