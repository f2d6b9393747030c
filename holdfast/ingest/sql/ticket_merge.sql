WITH all_tickets AS {tickets_after_delivery}
SELECT
    merged.*,
    CASE
        WHEN stored.ticket_id IS NULL THEN 'inserted'
        WHEN merged IS DISTINCT FROM stored THEN 'updated'
        ELSE 'unchanged'
    END AS change
FROM (WITH raw_chamados_suporte AS (FROM all_tickets) FROM {stg_tickets}) AS merged
LEFT JOIN {stg_tickets} AS stored ON stored.ticket_id = merged.ticket_id
