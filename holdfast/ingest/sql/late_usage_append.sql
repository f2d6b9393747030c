SELECT
    date_trunc('month', data_log)::DATE AS month,
    count(*) FILTER (NOT late) AS rows_before,
    count(*) FILTER (late) AS rows_appended,
    count(*) AS rows_after
FROM (
    SELECT data_log, false AS late FROM raw_uso_produto
    UNION ALL
    SELECT data_log, true FROM {accepted_records} WHERE target_table = 'raw_uso_produto'
)
GROUP BY ALL
