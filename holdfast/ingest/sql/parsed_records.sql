-- One row per delivered record, with its payload as JSON if that is an object.
SELECT
    *,
    count(*) AS copies,
    CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\x7b') THEN payload::JSON END
        AS body
FROM landing_records
GROUP BY ALL
