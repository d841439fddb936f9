-- needs: expense_star
SELECT registro_operadora, cnpj, dg AS tax_id_digits, tax_id_valid FROM registry_keyed
