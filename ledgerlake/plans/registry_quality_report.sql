-- needs: expense_star
SELECT (SELECT count(*) FROM operator_registry)::BIGINT AS rows,
       (SELECT count(*) FROM registry_keyed WHERE repaired IS NULL)::BIGINT AS invalid_keys,
       (SELECT count(DISTINCT repaired) FROM registry_keyed)::BIGINT AS distinct_keys,
       (SELECT count(*) FROM (SELECT repaired FROM registry_keyed WHERE repaired IS NOT NULL
                              GROUP BY repaired HAVING count(*) > 1))::BIGINT AS repeated_keys,
       ((SELECT count(*) FROM operator_registry)
        - (SELECT count(*) FROM (SELECT DISTINCT * FROM operator_registry)))::BIGINT AS duplicate_rows,
       (SELECT count(*) FROM operator_registry WHERE cnpj IS NULL)::BIGINT AS null_tax_ids,
       (SELECT count(*) FROM registry_keyed WHERE tax_id_valid)::BIGINT AS valid_tax_ids
