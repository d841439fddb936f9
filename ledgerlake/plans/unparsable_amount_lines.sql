-- needs: expense_star
SELECT source_file, line_no, amount_text AS raw_amount
FROM expense_lines
WHERE has_amount AND amount_text IS NOT NULL AND amount IS NULL
