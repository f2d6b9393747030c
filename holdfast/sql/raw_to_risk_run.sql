WITH sizes AS (
    SELECT
        (SELECT count(*) FROM raw_clientes) + (SELECT count(*) FROM raw_uso_produto)
            + (SELECT count(*) FROM raw_chamados_suporte) + (SELECT count(*) FROM raw_churn_target)
            AS raw,
        count(*) AS mart,
        count(*) FILTER (churn_status IN (0, 1)) AS labelled
    FROM {fct_customer_kpis}
)
SELECT
    unnest([1, 2, 3, 4]) AS stage_no,
    unnest(['load', 'transform', 'train', 'score']) AS stage,
    unnest([raw, raw, labelled, mart]) AS rows_in,
    unnest([raw, mart, labelled - (labelled + 4) // 5, mart]) AS rows_out
FROM sizes
