WITH
raw_rows AS (
    SELECT
        'raw_uso_produto' AS source_table, id_cliente, minutos_na_feature AS minutes,
        EXISTS (FROM {stg_usage} WHERE customer_id = id_cliente) AS staged
    FROM raw_uso_produto
    UNION ALL
    SELECT 'raw_chamados_suporte', id_cliente, NULL, kept FROM {tickets_as_cleaned}
),
fates AS (
    SELECT
        source_table, minutes,
        CASE
            WHEN NOT staged THEN 'dropped_in_staging'
            WHEN kept IS NULL THEN 'unknown_customer'
            WHEN NOT kept THEN 'customer_dropped'
            ELSE 'in_mart'
        END AS outcome
    FROM raw_rows
    LEFT JOIN {customers_as_cleaned} USING (id_cliente)
),
lines AS (
    SELECT
        source_table,
        unnest(['dropped_in_staging', 'unknown_customer', 'customer_dropped', 'in_mart']) AS outcome
    FROM (SELECT unnest(['raw_uso_produto', 'raw_chamados_suporte']) AS source_table)
)
SELECT
    source_table, outcome,
    count(fates.outcome) AS n_rows,
    if(source_table = 'raw_uso_produto', ifnull(sum(minutes), 0), NULL)::BIGINT AS minutes
FROM lines
LEFT JOIN fates USING (source_table, outcome)
GROUP BY source_table, outcome
