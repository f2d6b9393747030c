WITH activity AS (
    SELECT DISTINCT customer_id, log_date FROM {stg_usage} JOIN {stg_customers} USING (customer_id)
)
SELECT
    day,
    count(DISTINCT customer_id) FILTER (log_date = day) AS active_1d,
    count(DISTINCT customer_id) FILTER (log_date > day - 7) AS active_7d,
    count(DISTINCT customer_id) AS active_30d,
    active_1d / nullif(active_30d, 0) AS stickiness
FROM (SELECT {as_of} - back::INT AS day FROM range(365) AS days (back))
LEFT JOIN activity ON log_date BETWEEN day - 29 AND day
GROUP BY day
