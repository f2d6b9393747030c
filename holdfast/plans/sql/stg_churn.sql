SELECT * FROM raw_churn_target AS labels (customer_id, churn_status)
