-- needs: expense_star
, judged AS (
    SELECT repaired AS entity_id, year, quarter, amount, trim(amount_text) AS written,
           amount IS NOT NULL AND regexp_full_match(trim(amount_text), '[+-]?[0-9]+\.[0-9]{1,2}') AS suspect
    FROM keyed WHERE repaired IS NOT NULL
)
SELECT entity_id, year, quarter, count(*) FILTER (suspect) AS suspect_lines, sum(amount)::DECIMAL(25, 2) AS total,
       sum(CASE WHEN suspect THEN TRY_CAST(written AS DECIMAL(25, 2)) ELSE amount END)::DECIMAL(25, 2) AS corrected_total
FROM judged GROUP BY ALL HAVING count(*) FILTER (suspect) > 0
