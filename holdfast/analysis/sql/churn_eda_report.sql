SELECT *, (SELECT count(*) FROM {stg_customers}) AS mart_rows, 19 AS mart_columns
FROM (
    SELECT 'column_profile' AS report_table, count(*) AS n_rows FROM {column_profile}
    UNION ALL SELECT 'numeric_profile', count(*) FROM {numeric_profile}
    UNION ALL SELECT 'churn_distribution', count(*) FROM {churn_distribution}
    UNION ALL SELECT 'plan_distribution', count(*) FROM {plan_distribution}
    UNION ALL SELECT 'churn_rate_by_plan', count(*) FROM {churn_rate_by_plan}
    UNION ALL SELECT 'feature_histograms', count(*) FROM {feature_histograms}
    UNION ALL SELECT 'feature_box_stats', count(*) FROM {feature_box_stats}
)
