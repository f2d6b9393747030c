SELECT
    customer_id,
    count(*) AS total_logins,
    sum(minutes_on_feature)::BIGINT AS total_minutes_on_platform,
    avg(minutes_on_feature) AS avg_minutes_per_session,
    count(DISTINCT feature_used) AS distinct_features_used,
    max(log_date) AS last_login_date,
    least(count(*) FILTER (regexp_matches(feature_used, 'financeiro|nfe')), 1)
        AS used_financial_features_flag
FROM {stg_usage}
GROUP BY customer_id
