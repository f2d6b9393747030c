SELECT
    id_chamado AS ticket_id,
    count(*) AS copies,
    count(DISTINCT ticket) AS versions,
    count(DISTINCT id_cliente) AS n_customers,
    min(data_abertura) AS first_opened,
    max(data_abertura) AS last_opened
FROM raw_chamados_suporte AS ticket
GROUP BY id_chamado
HAVING copies > 1
