FROM {stg_tickets}
JOIN (SELECT id_chamado AS ticket_id, count(*) AS copies FROM raw_chamados_suporte GROUP BY ALL)
    USING (ticket_id)
