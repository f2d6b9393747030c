-- One row per labelled customer and model input, with the number of smaller and of equal values.
SELECT
    *,
    rank() OVER (PARTITION BY feature ORDER BY value) - 1 AS n_smaller,
    count(*) OVER (PARTITION BY feature, value) AS n_equal,
    count(*) OVER (PARTITION BY feature) AS n_all
FROM (
    UNPIVOT {model_frame}
    ON COLUMNS(* EXCLUDE (customer_id, churn_status)) INTO NAME feature VALUE value
)
