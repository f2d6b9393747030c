SELECT
    feature, churn_status, count(*) AS n, q1, median, q3,
    min(value) FILTER (side IS NULL) AS whisker_low,
    max(value) FILTER (side IS NULL) AS whisker_high,
    count(side) AS n_outliers
FROM {fenced_values}
GROUP BY ALL
