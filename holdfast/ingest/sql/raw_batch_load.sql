SELECT
    batch_no, target_table,
    count(*) AS rows_loaded,
    (sum(count(*)) OVER (PARTITION BY target_table ORDER BY batch_no))::BIGINT AS rows_total
FROM {landing_validation}
WHERE status = 'ok'
GROUP BY batch_no, target_table
