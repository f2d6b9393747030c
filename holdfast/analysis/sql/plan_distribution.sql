SELECT
    plan,
    count(*) AS n_customers,
    100 * count(*) / sum(count(*)) OVER () AS pct,
    (row_number() OVER (ORDER BY count(*) DESC, plan))::INT AS position
FROM {fct_customer_kpis}
GROUP BY plan
