-- The customers that are active at each month's end, and whether they then fall silent.
SELECT
    as_of, customer_id,
    CASE date_diff('month', as_of, {as_of} + 1)
        WHEN 1 THEN 'forecast' WHEN 2 THEN 'test' WHEN 3 THEN 'test' ELSE 'train'
    END AS split,
    CASE WHEN split <> 'forecast' THEN (NOT EXISTS (
        FROM {stg_usage} AS logs
        WHERE logs.customer_id = snapshots.customer_id AND log_date - as_of BETWEEN 1 AND 30
    ))::INT END AS went_silent
FROM {kpi_snapshot_backfill} AS snapshots
WHERE days_since_last_login <= 30
