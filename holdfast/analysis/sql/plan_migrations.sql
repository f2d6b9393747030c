WITH all_customers AS {customers_after_delivery}
SELECT
    earlier.plan AS plan_before,
    later.plan AS plan_after,
    count(*) AS n_customers,
    ifnull(sum(earlier.mrr), 0) AS mrr_before,
    ifnull(sum(later.mrr), 0) AS mrr_after
FROM {stg_customers} AS earlier
FULL JOIN (WITH raw_clientes AS (FROM all_customers) FROM {stg_customers}) AS later
    USING (customer_id)
GROUP BY ALL
