SELECT
    feature,
    count(value) AS n,
    min(value) AS min_value,
    max(value) AS max_value,
    avg(value) AS mean,
    median(value) AS median,
    stddev_samp(value) AS stddev,
    if(min_value < max_value, avg(deviation ** 3) / avg(deviation ** 2) ** 1.5, NULL) AS skewness,
    avg((value = 0)::INT) AS zero_share
FROM (SELECT *, value - avg(value) OVER (PARTITION BY feature) AS deviation FROM {mart_values})
GROUP BY feature
