WITH monthly AS (
    SELECT
        date_trunc('month', opened_at)::DATE AS month,
        ifnull(plan, 'unknown') AS plan,
        ticket_type,
        count(*) AS n_tickets,
        count(*) FILTER (ticket_type = 'bug' AND priority = 'Alta') AS n_critical,
        count(DISTINCT customer_id) AS n_customers
    FROM {stg_tickets}
    LEFT JOIN {stg_customers} USING (customer_id)
    WHERE opened_at IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT monthly.*, n_tickets - ifnull(n_before, 0) AS change
FROM monthly
LEFT JOIN (
    SELECT (month + INTERVAL 1 MONTH)::DATE AS month, plan, ticket_type, n_tickets AS n_before
    FROM monthly
) USING (month, plan, ticket_type)
