SELECT
    id_cliente AS customer_id, nome_empresa AS company_name, data_contrato AS contract_date,
    plan, mrr
FROM {customers_as_cleaned}
WHERE kept
