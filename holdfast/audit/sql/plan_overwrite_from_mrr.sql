SELECT customer_id, mrr, ifnull(priced, plan) AS plan, priced IS NOT NULL AS overwritten
FROM {stg_customers}
LEFT JOIN (VALUES ('basic', 50, 150), ('pro', 200, 500), ('enterprise', 1000, 5000))
    AS prices (priced, low, high) ON plan = 'undefined' AND mrr BETWEEN low AND high
