SELECT
    customer_id,
    log_date AS last_active,
    lead(log_date) OVER (PARTITION BY customer_id ORDER BY log_date) AS resumed_on,
    ifnull(resumed_on, {as_of}) - log_date AS silent_days
FROM (
    SELECT DISTINCT customer_id, log_date
    FROM {stg_usage}
    JOIN {stg_customers} USING (customer_id)
    WHERE log_date <= {as_of}
)
QUALIFY silent_days > 30
