WITH waits AS (
    SELECT
        plan, churn_status,
        (
            SELECT min(log_date) FROM {stg_usage} AS logs
            WHERE logs.customer_id = customers.customer_id
                AND log_date BETWEEN contract_date AND {as_of}
        ) - contract_date AS wait
    FROM {stg_customers} AS customers
    LEFT JOIN {stg_churn} USING (customer_id)
    WHERE contract_date <= {as_of}
)
SELECT
    plan,
    CASE
        WHEN wait IS NULL THEN 'not_yet'
        WHEN wait > 30 THEN 'later'
        WHEN wait > 7 THEN 'first_month'
        ELSE 'first_week'
    END AS started,
    count(*) AS n_customers,
    avg(wait) AS mean_days_to_start,
    100 * avg(churn_status) FILTER (churn_status IN (0, 1)) AS churn_rate_pct
FROM waits
GROUP BY ALL
