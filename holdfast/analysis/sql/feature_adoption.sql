SELECT
    plan, feature_used,
    count(*) AS n_logs,
    ifnull(sum(minutes_on_feature), 0)::BIGINT AS total_minutes,
    count(DISTINCT customer_id) AS n_customers,
    100 * n_customers / plan_size AS adoption_pct,
    100 * count(DISTINCT customer_id) FILTER (churn_status = 1)
        / nullif(count(DISTINCT customer_id) FILTER (churn_status IN (0, 1)), 0) AS churn_rate_pct
FROM (SELECT *, count(*) OVER (PARTITION BY plan) AS plan_size FROM {stg_customers})
JOIN {stg_usage} USING (customer_id)
LEFT JOIN {stg_churn} USING (customer_id)
WHERE feature_used IS NOT NULL
GROUP BY plan, feature_used, plan_size
