SELECT
    feature,
    (1 + 10 * n_smaller // n_all)::INT AS decile,
    count(*) AS n_customers,
    min(value) AS min_value,
    max(value) AS max_value,
    sum(churn_status)::BIGINT AS n_churned,
    100 * avg(churn_status) AS churn_rate_pct
FROM {model_values}
GROUP BY ALL
