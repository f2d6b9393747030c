WITH
known AS (SELECT id_cliente FROM raw_clientes),
tallies AS (
    SELECT
        'raw_clientes' AS table_name,
        count(*) - count(DISTINCT id_cliente) AS duplicate_key,
        count(*) FILTER (
            id_cliente NOT IN (SELECT id_cliente FROM raw_churn_target WHERE churn_status NOTNULL)
        ) AS missing_label
    FROM raw_clientes
    UNION ALL BY NAME
    SELECT
        'raw_uso_produto' AS table_name,
        count(*) - count(DISTINCT id_log) AS duplicate_key,
        count(*) - count(id_cliente) AS null_customer,
        count(id_cliente) FILTER (id_cliente NOT IN (FROM known)) AS unknown_customer
    FROM raw_uso_produto
    UNION ALL BY NAME
    SELECT
        'raw_chamados_suporte' AS table_name,
        count(*) - count(DISTINCT id_chamado) AS duplicate_key,
        count(*) - count(id_cliente) AS null_customer,
        count(id_cliente) FILTER (id_cliente NOT IN (FROM known)) AS unknown_customer
    FROM raw_chamados_suporte
    UNION ALL BY NAME
    SELECT
        'raw_churn_target' AS table_name,
        count(*) - count(DISTINCT id_cliente) AS duplicate_key,
        count(id_cliente) FILTER (id_cliente NOT IN (FROM known)) AS unknown_customer,
        count(*) FILTER (churn_status NOT IN (0, 1)) AS label_not_binary
    FROM raw_churn_target
)
SELECT table_name, test_name, n_failed, n_failed = 0 AS passed
FROM (UNPIVOT tallies ON COLUMNS(* EXCLUDE table_name) INTO NAME test_name VALUE n_failed)
