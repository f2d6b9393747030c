SELECT
    target_table,
    key AS field,
    CASE
        WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN type = 'VARCHAR' THEN 'string'
        ELSE lower(type)
    END AS json_type,
    count(*) AS n_records,
    min(batch_no) AS first_batch,
    max(batch_no) AS last_batch,
    bool_or((target_table, key) IN (SELECT (target_table, field) FROM {declared_columns}))
        AS declared
FROM {parsed_records}, json_each(body)
WHERE target_table IN (SELECT target_table FROM {declared_columns})
GROUP BY 1, 2, 3
