WITH ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY feature ORDER BY value NULLS LAST)
            + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS mean_rank
    FROM (SELECT * REPLACE (if(churn_status IN (0, 1), value, NULL) AS value) FROM {mart_values})
)
SELECT
    * EXCLUDE (churned, rank_sum),
    (rank_sum - churned * (churned + 1) / 2) / nullif(churned * (n - churned), 0) AS auc
FROM (
    SELECT
        feature,
        count(value) AS n,
        avg(value) FILTER (churn_status = 0) AS mean_retained,
        avg(value) FILTER (churn_status = 1) AS mean_churned,
        nullif(corr(value, churn_status), 'nan') AS correlation,
        count(value) FILTER (churn_status = 1) AS churned,
        sum(mean_rank) FILTER (churn_status = 1 AND value IS NOT NULL) AS rank_sum
    FROM ranked
    GROUP BY feature
)
