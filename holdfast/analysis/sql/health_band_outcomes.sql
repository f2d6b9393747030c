SELECT
    health_band,
    count(*) AS n_customers,
    avg(health_score) AS mean_score,
    ifnull(sum(mrr), 0) AS total_mrr,
    100 * avg(churn_status) FILTER (churn_status IN (0, 1)) AS churn_rate_pct
FROM {health_score}
LEFT JOIN {stg_churn} USING (customer_id)
GROUP BY health_band
