WITH
frame AS {analysis_frame},
filled AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM frame) ON COLUMNS(*) INTO NAME column_name VALUE n
),
described AS (
    SELECT
        column_name,
        (row_number() OVER ())::INT AS position,
        CASE column_type
            WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type)
        END AS data_type,
        (SELECT count(*) FROM frame) AS n_rows
    FROM (DESCRIBE FROM {analysis_frame})
)
SELECT described.*, n_rows - n AS n_null, 100 * n_null / nullif(n_rows, 0) AS pct_null
FROM described
JOIN filled USING (column_name)
