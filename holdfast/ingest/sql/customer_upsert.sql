SELECT
    merged.*,
    CASE
        WHEN stored.id_cliente IS NULL THEN 'inserted'
        WHEN merged IS DISTINCT FROM stored THEN 'updated'
        ELSE 'unchanged'
    END AS change
FROM {customers_after_delivery} AS merged
LEFT JOIN raw_clientes AS stored ON stored.id_cliente = merged.id_cliente
