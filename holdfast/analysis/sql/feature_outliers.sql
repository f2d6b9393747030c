SELECT customer_id, feature, churn_status, value, side FROM {fenced_values} WHERE side IS NOT NULL
