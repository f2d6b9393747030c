SELECT
    customer_id,
    idle_days / 60 AS churn_probability,
    printf('%.1f%%', 100 * churn_probability) AS churn_pct,
    ['low', 'medium', 'high'][level] AS risk_band,
    ['maintain_and_upsell', 'monitor_and_check_in', 'engage_now'][level] AS recommended_action
FROM (
    SELECT
        customer_id,
        least(greatest(days_since_last_login, 0), 60) AS idle_days,
        1 + (idle_days >= 18)::INT + (idle_days >= 30)::INT AS level
    FROM {fct_customer_kpis}
)
