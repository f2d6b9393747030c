WITH members AS (
    SELECT
        customer_id,
        date_trunc('month', contract_date)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM {stg_customers}
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, log_date)::INT AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS n_active,
    100 * n_active / cohort_size AS retention_pct
FROM members
JOIN {stg_usage} USING (customer_id)
WHERE log_date BETWEEN cohort_month AND {as_of}
GROUP BY 1, 2, 3
