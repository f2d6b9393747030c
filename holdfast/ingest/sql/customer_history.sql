WITH
nightly AS (
    SELECT DISTINCT ON (id_cliente, batch_no)
        id_cliente, nome_empresa, plano, mrr_raw, data_contrato, batch_no,
        to_json([nome_empresa, plano, mrr_raw, data_contrato::VARCHAR]) AS details
    FROM (
        FROM raw_clientes
        UNION ALL BY NAME
        FROM {accepted_records} WHERE target_table = 'raw_clientes'
    )
    ORDER BY record_id DESC
),
changes AS (
    FROM nightly
    QUALIFY details IS DISTINCT FROM
        lag(details) OVER (PARTITION BY id_cliente ORDER BY batch_no NULLS FIRST)
)
SELECT
    id_cliente, (row_number() OVER in_order)::INT AS version,
    nome_empresa, plano, mrr_raw, data_contrato,
    batch_no AS from_batch, lead(batch_no) OVER in_order AS to_batch,
    to_batch IS NULL AS is_current
FROM changes
WINDOW in_order AS (PARTITION BY id_cliente ORDER BY batch_no NULLS FIRST)
