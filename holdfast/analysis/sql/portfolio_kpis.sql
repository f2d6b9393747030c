SELECT
    ifnull(plan, 'all') AS plan,
    count(*) AS n_customers,
    count(*) FILTER (churn_status IN (0, 1)) AS n_labelled,
    count(*) FILTER (churn_status = 1) AS n_churned,
    100 * n_churned / nullif(n_labelled, 0) AS churn_rate_pct,
    ifnull(sum(mrr), 0) AS total_mrr,
    ifnull(sum(mrr) FILTER (churn_status = 1), 0) AS churned_mrr,
    avg(mrr) AS avg_mrr
FROM {fct_customer_kpis} AS mart
GROUP BY ROLLUP (mart.plan)
