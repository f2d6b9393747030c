WITH ranked AS (
    SELECT *, n_smaller + (n_equal + 1) / 2 AS mean_rank
    FROM {model_inputs}
    LEFT JOIN {model_values} USING (feature)
)
SELECT
    a.feature AS feature_a,
    b.feature AS feature_b,
    count(a.value) AS n,
    nullif(corr(a.value, b.value), 'nan') AS pearson,
    nullif(corr(a.mean_rank, b.mean_rank), 'nan') AS spearman
FROM ranked AS a
JOIN ranked AS b ON a.customer_id IS NOT DISTINCT FROM b.customer_id AND a.feature < b.feature
GROUP BY ALL
