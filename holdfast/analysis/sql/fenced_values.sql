-- The labelled customers' values with their box, and the side on which they lie beyond its fences.
SELECT
    *,
    CASE
        WHEN value < q1 - 1.5 * (q3 - q1) THEN 'low'
        WHEN value > q3 + 1.5 * (q3 - q1) THEN 'high'
    END AS side
FROM (
    SELECT
        *,
        quantile_cont(value, 0.25) OVER box AS q1,
        quantile_cont(value, 0.5) OVER box AS median,
        quantile_cont(value, 0.75) OVER box AS q3
    FROM {mart_values}
    WHERE value IS NOT NULL AND churn_status IS NOT NULL
    WINDOW box AS (PARTITION BY feature, churn_status)
)
