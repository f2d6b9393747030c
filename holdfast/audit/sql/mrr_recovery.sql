SELECT
    id_cliente AS customer_id,
    mrr_raw,
    CASE
        WHEN regexp_full_match(amount, '-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+),[0-9]{1,2}')
            AND length(regexp_replace(split_part(amount, ',', 1), '[-.]', '', 'g')) <= 15
        THEN replace(replace(amount, '.', ''), ',', '.')::DOUBLE
    END AS recovered_mrr
FROM (
    SELECT
        *,
        regexp_replace(
            regexp_replace(mrr_raw, {white_space}, '', 'g'), '^R\$[\t-\r\x{85}\p{Z}]*', ''
        ) AS amount
    FROM {customers_as_cleaned}
    WHERE kept AND mrr IS NULL
)
