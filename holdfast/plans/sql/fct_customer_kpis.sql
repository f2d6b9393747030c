SELECT measured.*, churn_status
FROM (
    SELECT
        customer_id, company_name, plan, mrr, contract_date,
        {as_of} - contract_date AS customer_tenure_days,
        count(*) FILTER (kind = 'ticket') AS total_tickets,
        count(*) FILTER (critical) AS total_critical_tickets,
        count(*) FILTER (kind = 'ticket' AND {as_of} - day <= 30) AS tickets_last_30d,
        total_critical_tickets / greatest(total_tickets, 1) AS critical_ticket_ratio,
        count(*) FILTER (kind = 'log') AS total_logins,
        ifnull(sum(minutes), 0)::BIGINT AS total_minutes,
        total_minutes / greatest(count(minutes), 1) AS avg_session_minutes,
        count(DISTINCT feature_used) AS distinct_features_used,
        least(count(*) FILTER (regexp_matches(feature_used, 'financeiro|nfe')), 1)
            AS used_financial_features_flag,
        ifnull(min({as_of} - day) FILTER (kind = 'log'), 9999) AS days_since_last_login,
        ifnull(min({as_of} - day) FILTER (kind = 'ticket'), 9999) AS days_since_last_ticket,
        least(days_since_last_login, days_since_last_ticket) AS days_since_last_interaction,
        total_tickets / nullif(total_logins, 0) AS tickets_per_login
    FROM {stg_customers}
    LEFT JOIN {interactions} USING (customer_id)
    GROUP BY customer_id, company_name, plan, mrr, contract_date
) AS measured
LEFT JOIN {stg_churn} USING (customer_id)
