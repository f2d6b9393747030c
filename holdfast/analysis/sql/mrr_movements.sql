WITH
all_customers AS {customers_after_delivery},
moved AS (
    SELECT
        customer_id, earlier.mrr AS mrr_before, later.mrr AS mrr_after,
        CASE
            WHEN earlier.customer_id IS NULL THEN 'new'
            WHEN later.customer_id IS NULL THEN 'dropped'
            WHEN later.mrr > earlier.mrr THEN 'expansion'
            WHEN later.mrr < earlier.mrr THEN 'contraction'
            WHEN later.mrr = earlier.mrr THEN 'unchanged'
            ELSE 'unknown'
        END AS movement
    FROM {stg_customers} AS earlier
    FULL JOIN (WITH raw_clientes AS (FROM all_customers) FROM {stg_customers}) AS later
        USING (customer_id)
)
SELECT
    movement,
    count(customer_id) AS n_customers,
    ifnull(sum(mrr_before), 0) AS mrr_before,
    ifnull(sum(mrr_after), 0) AS mrr_after
FROM unnest(['new', 'dropped', 'unknown', 'expansion', 'contraction', 'unchanged'])
    AS movements (movement)
LEFT JOIN moved USING (movement)
GROUP BY movement
