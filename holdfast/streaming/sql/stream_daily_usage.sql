SELECT
    log_date, feature_used,
    count(*) AS n_logs,
    sum(minutes_on_feature)::BIGINT AS total_minutes,
    max(minutes_on_feature) AS max_minutes
FROM (SELECT DISTINCT * FROM {stg_usage} WHERE log_date IS NOT NULL)
GROUP BY log_date, feature_used
