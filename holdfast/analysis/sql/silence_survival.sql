WITH
activity AS (
    SELECT DISTINCT customer_id, log_date
    FROM {stg_usage}
    JOIN {stg_customers} USING (customer_id)
    WHERE log_date <= {as_of}
),
gaps AS (
    SELECT
        ifnull(later.log_date, {as_of}) - earlier.log_date AS days,
        later.log_date NOTNULL AS ended
    FROM activity AS earlier
    ASOF LEFT JOIN activity AS later
        ON earlier.customer_id = later.customer_id AND earlier.log_date < later.log_date
),
rates AS (
    SELECT
        silent_days,
        count(*) FILTER (days = silent_days AND ended) AS n_ended,
        count(*) FILTER (days = silent_days AND NOT ended) AS n_open,
        count(*) AS n_reached,
        n_ended / n_reached AS return_rate
    FROM (SELECT DISTINCT days AS silent_days FROM gaps WHERE days > 0)
    JOIN gaps ON days >= silent_days
    GROUP BY silent_days
)
SELECT *, product(1 - return_rate) OVER (ORDER BY silent_days) AS survival FROM rates
