SELECT
    customer_id, plan, mrr,
    50 * least(30 * ifnull(n_logs, 0) / greatest(customer_tenure_days, 30) / 8, 1)
        + 50 * least(ifnull(n_features, 0) / 8, 1) AS usage_score,
    100 / (1 + total_critical_tickets + tickets_last_30d / 4) AS support_score,
    100 * 0.5 ** (ifnull(idle_days, 9999) / 14) AS recency_score,
    0.35 * usage_score + 0.20 * support_score + 0.45 * recency_score AS health_score,
    CASE
        WHEN health_score >= 70 THEN 'healthy'
        WHEN health_score >= 40 THEN 'watch'
        ELSE 'at_risk'
    END AS health_band
FROM {fct_customer_kpis}
LEFT JOIN (
    SELECT
        customer_id,
        count(*) AS n_logs,
        count(DISTINCT feature_used) AS n_features,
        {as_of} - max(log_date) AS idle_days
    FROM {stg_usage}
    WHERE log_date IS NULL OR log_date <= {as_of}
    GROUP BY customer_id
) USING (customer_id)
