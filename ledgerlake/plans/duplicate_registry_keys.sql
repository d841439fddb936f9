-- needs: expense_star
SELECT repaired AS entity_id, count(*)::BIGINT AS rows,
       count(DISTINCT (registro_operadora, cnpj, razao_social, nome_fantasia, modalidade, cidade, uf, data_registro_ans))::BIGINT AS distinct_rows,
       count(DISTINCT razao_social)::BIGINT AS distinct_names
FROM registry_keyed WHERE repaired IS NOT NULL
GROUP BY repaired HAVING count(*) > 1
