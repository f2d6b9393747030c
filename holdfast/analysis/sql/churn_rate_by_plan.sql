SELECT
    plan,
    count(churn_status) AS n_labelled,
    100 * avg(churn_status) AS churn_rate_pct,
    (row_number() OVER (ORDER BY avg(churn_status) DESC NULLS LAST, plan))::INT AS position
FROM {fct_customer_kpis}
GROUP BY plan
