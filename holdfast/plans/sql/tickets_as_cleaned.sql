-- Every raw ticket row with what staging makes of it.
SELECT
    *,
    1 = row_number() OVER (
        PARTITION BY id_chamado
        ORDER BY data_abertura NULLS FIRST, id_cliente NULLS FIRST,
            tipo_chamado NULLS FIRST, prioridade NULLS FIRST
    ) AS kept,
    CASE lower(regexp_replace(tipo_chamado, {white_space}, '', 'g'))
        WHEN 'bug crítico' THEN 'bug'
        WHEN 'bug critico' THEN 'bug'
        WHEN 'bug' THEN 'bug'
        WHEN 'dúvida' THEN 'question'
        WHEN 'solicitação feature' THEN 'feature_request'
        WHEN 'solicitação' THEN 'feature_request'
        ELSE 'other'
    END AS ticket_type,
    ifnull(prioridade, 'Não Definida') AS priority
FROM raw_chamados_suporte
