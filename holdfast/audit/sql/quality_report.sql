WITH tallies AS (
    SELECT
        'raw_clientes' AS table_name,
        count(*) AS n_total,
        count(*) - count(plano) AS null_plan,
        count(*) FILTER (plano NOT IN ('Basic', 'Pro', 'Enterprise')) AS plan_spelling,
        count(*) FILTER (starts_with(mrr_raw, 'R$ ')) AS currency_mrr,
        count(*) FILTER (NOT kept) AS invalid_mrr,
        count(*) FILTER (kept AND mrr IS NULL) AS unparsed_mrr
    FROM {customers_as_cleaned}
    UNION ALL BY NAME
    SELECT
        'raw_chamados_suporte' AS table_name,
        count(*) AS n_total,
        count(*) - count(prioridade) AS null_priority,
        count(*) - count(*) FILTER (
            tipo_chamado IN ('Dúvida', 'Bug Crítico', 'Bug Baixo', 'Solicitação Feature')
        ) AS type_spelling,
        count(*) - count(DISTINCT id_chamado) AS duplicate_tickets,
        count(*) FILTER (data_abertura > {as_of}) AS future_tickets
    FROM raw_chamados_suporte
    UNION ALL BY NAME
    SELECT
        'raw_uso_produto' AS table_name,
        count(*) AS n_total,
        count(*) - (SELECT count(*) FROM {stg_usage}) AS bad_id_pattern,
        (SELECT count(*) FROM {orphan_usage}) AS orphan_logs,
        count(*) FILTER (data_log > {as_of}) AS future_logs
    FROM raw_uso_produto
)
SELECT table_name, check_name, n_bad, n_total, 100 * n_bad / nullif(n_total, 0) AS pct_bad
FROM (UNPIVOT tallies ON COLUMNS(* EXCLUDE (table_name, n_total)) INTO NAME check_name VALUE n_bad)
