SELECT
    'stg_customers' AS relation, count(*) AS n_rows, 5 AS n_columns,
    count(DISTINCT customer_id) AS n_customers
FROM {stg_customers}
UNION ALL SELECT 'stg_tickets', count(*), 5, count(DISTINCT customer_id) FROM {stg_tickets}
UNION ALL SELECT 'stg_usage', count(*), 5, count(DISTINCT customer_id) FROM {stg_usage}
UNION ALL SELECT 'stg_churn', count(*), 2, count(DISTINCT customer_id) FROM {stg_churn}
UNION ALL
SELECT 'fct_customer_kpis', count(*), 20, count(DISTINCT customer_id) FROM {fct_customer_kpis}
