-- needs: expense_star
SELECT entity_id,
       json_object('registro_ans', entity_id, 'cnpj', tax_id, 'razao_social', legal_name,
                   'modalidade', modality, 'uf', state)::VARCHAR AS json
FROM dimension
