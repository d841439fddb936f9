-- needs: expense_star
SELECT source_file, key_pos, account_pos, description_pos, opening_pos, amount_pos,
       description_pos IS NOT NULL AS has_description
FROM resolved
