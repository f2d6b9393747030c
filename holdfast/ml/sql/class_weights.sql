SELECT
    customer_id, churn_status,
    count(*) OVER (PARTITION BY churn_status) AS class_rows,
    count(*) OVER () / (count(DISTINCT churn_status) OVER () * class_rows) AS weight
FROM {model_frame}
