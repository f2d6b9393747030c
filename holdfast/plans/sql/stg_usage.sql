SELECT *
FROM raw_uso_produto AS logs (usage_log_id, customer_id, log_date, feature_used, minutes_on_feature)
WHERE starts_with(customer_id, 'cli') AND length(customer_id) > 3
