WITH written AS (
    SELECT
        target_table AS destination,
        CASE target_table
            WHEN 'raw_uso_produto' THEN id_log
            WHEN 'raw_chamados_suporte' THEN id_chamado
            ELSE id_cliente
        END AS id
    FROM {accepted_records}
    UNION ALL
    SELECT 'quarantine', record_id::VARCHAR FROM {landing_validation} WHERE status <> 'ok'
)
SELECT destination, count(id) AS n_rows, count(DISTINCT id) AS n_keys
FROM (SELECT target_table AS destination FROM {declared_columns} UNION SELECT 'quarantine')
LEFT JOIN written USING (destination)
GROUP BY destination
