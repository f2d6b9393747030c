SELECT
    id_chamado AS ticket_id, id_cliente AS customer_id, data_abertura AS opened_at,
    ticket_type, priority
FROM {tickets_as_cleaned}
WHERE kept
