SELECT
    customer_id,
    count(*) AS total_tickets,
    count(*) FILTER (ticket_type = 'bug' AND priority = 'Alta') AS total_critical_bug_tickets,
    count(*) FILTER ({as_of} - opened_at <= 30) AS total_tickets_last_30d,
    max(opened_at) AS last_ticket_date,
    total_critical_bug_tickets / total_tickets AS critical_ticket_ratio
FROM {stg_tickets}
GROUP BY customer_id
