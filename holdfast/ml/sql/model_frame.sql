SELECT
    customer_id, ifnull(mrr, 0) AS mrr, ifnull(customer_tenure_days, 0) AS customer_tenure_days,
    total_tickets, total_critical_tickets, tickets_last_30d, total_logins, total_minutes,
    avg_session_minutes, distinct_features_used, days_since_last_login, churn_status
FROM {fct_customer_kpis}
WHERE churn_status IN (0, 1)
