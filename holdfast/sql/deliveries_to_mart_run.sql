-- What the deliveries make of raw tables that start out empty.
WITH
no_customers AS (FROM raw_clientes WHERE false),
no_logs AS (FROM raw_uso_produto WHERE false),
no_tickets AS (FROM raw_chamados_suporte WHERE false),
no_labels AS (FROM raw_churn_target WHERE false)
FROM (
    WITH
    raw_clientes AS (FROM no_customers),
    raw_uso_produto AS (FROM no_logs),
    raw_chamados_suporte AS (FROM no_tickets),
    raw_churn_target AS (FROM no_labels)
    FROM {kpi_incremental_refresh}
)
