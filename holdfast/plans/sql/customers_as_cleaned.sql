-- Every raw customer row with what staging makes of it.
SELECT
    * EXCLUDE (spelling, amount),
    coalesce(mrr_raw <> 'Inválido', false) AS kept,
    CASE spelling
        WHEN 'basic' THEN 'basic'
        WHEN 'básico' THEN 'basic'
        WHEN 'pro' THEN 'pro'
        WHEN 'proo' THEN 'pro'
        WHEN 'enterprise' THEN 'enterprise'
        ELSE 'undefined'
    END AS plan,
    CASE
        WHEN regexp_full_match(amount, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(amount AS DOUBLE))
        THEN try_cast(amount AS DOUBLE)
    END AS mrr
FROM (
    SELECT
        *,
        lower(regexp_replace(plano, {white_space}, '', 'g')) AS spelling,
        regexp_replace(translate(replace(mrr_raw, 'R$ ', ''), ',', '.'), {white_space}, '', 'g')
            AS amount
    FROM raw_clientes
)
