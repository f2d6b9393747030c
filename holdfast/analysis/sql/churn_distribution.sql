SELECT
    churn_status,
    count(*) AS n_customers,
    100 * count(*) / sum(count(*)) OVER () AS pct,
    (row_number() OVER (ORDER BY count(*) DESC, churn_status))::INT AS position
FROM {fct_customer_kpis}
WHERE churn_status IS NOT NULL
GROUP BY churn_status
