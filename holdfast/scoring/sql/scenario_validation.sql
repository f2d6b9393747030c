WITH
entered AS (
    SELECT
        scenario_id,
        COLUMNS(* EXCLUDE (scenario_id, customer_id, submitted_at))::DOUBLE
    FROM scenario_inputs
),
verdicts AS (
    SELECT
        scenario_id,
        arg_min(input, list_position([
            'mrr', 'customer_tenure_days', 'total_tickets', 'total_critical_tickets',
            'tickets_last_30d', 'total_logins', 'total_minutes', 'avg_session_minutes',
            'distinct_features_used', 'days_since_last_login'
        ], input)) FILTER (value < 0 OR NOT isfinite(value)) AS reason,
        (count(*) - count(value))::INT AS n_defaulted
    FROM entered UNPIVOT INCLUDE NULLS (value FOR input IN (COLUMNS(* EXCLUDE scenario_id)))
    GROUP BY scenario_id
),
filled AS (
    SELECT
        scenario_id,
        ifnull(mrr, 500) AS mrr,
        ifnull(customer_tenure_days, 365) AS customer_tenure_days,
        ifnull(total_tickets, 10) AS total_tickets,
        ifnull(total_critical_tickets, 1) AS total_critical_tickets,
        ifnull(tickets_last_30d, 2) AS tickets_last_30d,
        ifnull(total_logins, 150) AS total_logins,
        ifnull(total_minutes, 5000) AS total_minutes,
        ifnull(avg_session_minutes, 30) AS avg_session_minutes,
        ifnull(distinct_features_used, 5) AS distinct_features_used,
        ifnull(days_since_last_login, 7) AS days_since_last_login
    FROM scenario_inputs
)
SELECT
    verdicts.scenario_id, reason IS NULL AS accepted, reason, n_defaulted,
    filled.* EXCLUDE (scenario_id)
FROM verdicts
LEFT JOIN filled ON filled.scenario_id = if(reason IS NULL, verdicts.scenario_id, NULL)
