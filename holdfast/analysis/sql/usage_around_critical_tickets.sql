SELECT
    ticket_id, customer_id, opened_at,
    count(*) FILTER (opened_at - log_date BETWEEN 1 AND 14) AS logs_before,
    count(*) FILTER (log_date - opened_at BETWEEN 1 AND 14) AS logs_after,
    ifnull(sum(minutes_on_feature) FILTER (opened_at - log_date BETWEEN 1 AND 14), 0)::BIGINT
        AS minutes_before,
    ifnull(sum(minutes_on_feature) FILTER (log_date - opened_at BETWEEN 1 AND 14), 0)::BIGINT
        AS minutes_after
FROM {stg_tickets}
LEFT JOIN {stg_usage} USING (customer_id)
WHERE ticket_type = 'bug' AND priority = 'Alta' AND customer_id NOTNULL AND opened_at NOTNULL
GROUP BY ticket_id, customer_id, opened_at
