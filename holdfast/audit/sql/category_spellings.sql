SELECT
    column_name, raw_value, staged_value,
    count(*) AS n_rows,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS pct,
    unmapped
FROM (
    SELECT 'plano', plano, plan, plan = 'undefined' FROM {customers_as_cleaned}
    UNION ALL
    SELECT 'tipo_chamado', tipo_chamado, ticket_type, ticket_type = 'other'
    FROM {tickets_as_cleaned}
    UNION ALL
    SELECT 'prioridade', prioridade, priority, priority NOT IN ('Alta', 'Média', 'Baixa')
    FROM {tickets_as_cleaned}
) AS spellings (column_name, raw_value, staged_value, unmapped)
GROUP BY column_name, raw_value, staged_value, unmapped
