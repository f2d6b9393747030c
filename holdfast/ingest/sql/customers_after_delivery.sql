SELECT DISTINCT ON (id_cliente) id_cliente, nome_empresa, plano, mrr_raw, data_contrato
FROM (
    FROM raw_clientes
    UNION ALL BY NAME
    FROM {accepted_records} WHERE target_table = 'raw_clientes'
)
ORDER BY batch_no DESC NULLS LAST, record_id DESC
