SELECT
    'raw_clientes' AS source_table, id_cliente AS record_key, id_cliente AS customer_id,
    data_contrato AS record_date, if(mrr_raw IS NULL, 'null_mrr', 'invalid_mrr') AS reason
FROM {customers_as_cleaned}
WHERE NOT kept
UNION ALL
SELECT 'raw_chamados_suporte', id_chamado, id_cliente, data_abertura, 'duplicate_ticket'
FROM {tickets_as_cleaned}
WHERE NOT kept
UNION ALL
SELECT
    'raw_uso_produto', id_log, id_cliente, data_log,
    if(id_cliente IS NULL, 'null_customer', 'bad_id_pattern')
FROM raw_uso_produto
WHERE NOT EXISTS (FROM {stg_usage} WHERE customer_id = id_cliente)
