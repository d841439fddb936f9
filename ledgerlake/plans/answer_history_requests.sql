-- needs: expense_star
, asked AS (
    SELECT args.ident AS ident, count(*)::BIGINT AS requests FROM api_requests
    WHERE route = '/api/operadoras/<registro_ans>/despesas' AND args.ident IS NOT NULL
    GROUP BY args.ident
)
SELECT a.ident, f.id, f.year, f.quarter, f.amount, a.requests
FROM asked a JOIN fact f ON f.entity_id = a.ident
