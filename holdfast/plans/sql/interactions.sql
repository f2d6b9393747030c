-- Staged tickets and logs as one list of what customers did.
SELECT
    customer_id, 'ticket' AS kind, opened_at AS day,
    ticket_type = 'bug' AND priority = 'Alta' AS critical
FROM {stg_tickets}
UNION ALL BY NAME
SELECT customer_id, 'log' AS kind, log_date AS day, feature_used, minutes_on_feature AS minutes
FROM {stg_usage}
