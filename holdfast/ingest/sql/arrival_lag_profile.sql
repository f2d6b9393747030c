WITH lags AS (
    SELECT
        target_table, batch_no,
        timezone('UTC', received_at)::DATE - CASE target_table
            WHEN 'raw_uso_produto' THEN data_log
            WHEN 'raw_chamados_suporte' THEN data_abertura
        END AS days
    FROM {accepted_records}
)
SELECT
    target_table, batch_no,
    count(*) AS n_records,
    count(*) FILTER (days > 1) AS n_late,
    count(*) FILTER (days < 0) AS n_ahead,
    list(days ORDER BY days)[(n_records + 1) // 2] AS median_lag,
    list(days ORDER BY days)[(99 * n_records + 99) // 100] AS p99_lag,
    max(days) AS max_lag
FROM lags
WHERE days IS NOT NULL
GROUP BY target_table, batch_no
