SELECT
    date_trunc('week', data_log)::DATE AS week_start,
    count(*) AS n_rows,
    count(*) - count(*) FILTER (starts_with(id_cliente, 'cli') AND length(id_cliente) > 3)
        AS n_bad_id,
    count(*) - count(customers.id_cliente) AS n_orphan,
    count(*) - count(feature_usada) AS n_null_feature,
    count(*) - count(*) FILTER (minutos_na_feature > 0) AS n_bad_minutes,
    count(*) FILTER (data_log < data_contrato) AS n_before_contract,
    count(*) FILTER (data_log > {as_of}) AS n_future
FROM raw_uso_produto
LEFT JOIN raw_clientes AS customers USING (id_cliente)
GROUP BY ALL
