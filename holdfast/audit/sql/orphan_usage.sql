SELECT
    *,
    ifnull(starts_with(customer_id, 'cli') AND length(customer_id) > 3, false) AS passes_staging
FROM raw_uso_produto AS logs (usage_log_id, customer_id, log_date, feature_used, minutes_on_feature)
WHERE NOT EXISTS (FROM raw_clientes WHERE id_cliente = customer_id)
