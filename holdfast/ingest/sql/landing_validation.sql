WITH fields AS (
    SELECT
        *,
        json_extract_string(body, '$.' || field) AS text,
        json_type(body, '$.' || field) AS kind,
        CASE column_type
            WHEN 'string' THEN kind = 'VARCHAR'
            WHEN 'int' THEN kind IN ('BIGINT', 'UBIGINT') AND try_cast(text AS INT) IS NOT NULL
            WHEN 'date' THEN regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                AND ifnull(try_cast(text AS DATE) >= DATE '0001-01-01', false)
        END AS fits
    FROM {parsed_records}
    LEFT JOIN {declared_columns} USING (target_table)
)
SELECT
    record_id, batch_no, target_table,
    CASE
        WHEN count(field) = 0 THEN 'unknown_table'
        WHEN count(body) = 0 THEN 'bad_json'
        WHEN bool_or(is_id AND text IS NULL) THEN 'missing_id'
        WHEN bool_or(text IS NOT NULL AND NOT fits) THEN 'bad_value'
        ELSE 'ok'
    END AS status,
    copies
FROM fields
GROUP BY record_id, batch_no, target_table, copies
