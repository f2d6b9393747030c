SELECT
    customer_id,
    count(DISTINCT age) FILTER (age BETWEEN 0 AND 29) AS recent_days,
    count(DISTINCT age) FILTER (age BETWEEN 30 AND 59) AS prior_days,
    ifnull(sum(minutes_on_feature) FILTER (age BETWEEN 0 AND 29), 0)::BIGINT AS recent_minutes,
    ifnull(sum(minutes_on_feature) FILTER (age BETWEEN 30 AND 59), 0)::BIGINT AS prior_minutes,
    if(prior_minutes > 0, recent_minutes / prior_minutes, NULL) AS minutes_ratio,
    prior_days > 0 AND recent_days = 0 AS went_silent
FROM {stg_customers}
LEFT JOIN (SELECT *, {as_of} - log_date AS age FROM {stg_usage}) USING (customer_id)
GROUP BY customer_id
