-- needs: expense_star
, openings AS (
    SELECT r.source_file, r.line_no, r.fields[h.opening_pos] AS o FROM filing_rows r JOIN resolved h USING (source_file)
), balances AS (
    SELECT k.repaired AS entity_id, year, quarter, amount AS closing,
           CASE WHEN o NOT IN (SELECT token FROM missing_tokens) THEN TRY_CAST(replace(replace(o, '.', ''), ',', '.') AS DECIMAL(15, 2)) END AS opening
    FROM keyed k JOIN openings USING (source_file, line_no) WHERE repaired IS NOT NULL
)
SELECT entity_id, year, quarter, count(*)::BIGINT AS lines,
       count(*) FILTER (opening IS NOT NULL AND closing IS NOT NULL)::BIGINT AS compared_lines,
       (sum(opening) FILTER (closing IS NOT NULL))::DECIMAL(25, 2) AS opening_total,
       (sum(closing) FILTER (opening IS NOT NULL))::DECIMAL(25, 2) AS closing_total,
       (sum(closing - opening))::DECIMAL(25, 2) AS movement
FROM balances GROUP BY entity_id, year, quarter
