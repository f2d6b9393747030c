-- A full build, with the raw tables standing for their updated selves.
WITH
all_logs AS (
    FROM raw_uso_produto
    UNION ALL
    SELECT id_log, id_cliente, data_log, feature_usada, minutos_na_feature
    FROM {accepted_records} WHERE target_table = 'raw_uso_produto'
),
all_tickets AS {tickets_after_delivery},
all_customers AS {customers_after_delivery},
all_labels AS (
    SELECT DISTINCT ON (id_cliente) id_cliente, churn_status
    FROM (
        FROM raw_churn_target
        UNION ALL BY NAME
        FROM {accepted_records} WHERE target_table = 'raw_churn_target'
    )
    ORDER BY batch_no DESC NULLS LAST, record_id DESC
)
FROM (
    WITH
    raw_clientes AS (FROM all_customers),
    raw_uso_produto AS (FROM all_logs),
    raw_chamados_suporte AS (FROM all_tickets),
    raw_churn_target AS (FROM all_labels)
    FROM {fct_customer_kpis}
)
