-- The columns of the raw tables, and which of them is each table's id.
FROM (
    VALUES
    ('raw_clientes', 'id_cliente', 'string', true),
    ('raw_clientes', 'nome_empresa', 'string', false),
    ('raw_clientes', 'plano', 'string', false),
    ('raw_clientes', 'mrr_raw', 'string', false),
    ('raw_clientes', 'data_contrato', 'date', false),
    ('raw_uso_produto', 'id_log', 'string', true),
    ('raw_uso_produto', 'id_cliente', 'string', false),
    ('raw_uso_produto', 'data_log', 'date', false),
    ('raw_uso_produto', 'feature_usada', 'string', false),
    ('raw_uso_produto', 'minutos_na_feature', 'int', false),
    ('raw_chamados_suporte', 'id_chamado', 'string', true),
    ('raw_chamados_suporte', 'id_cliente', 'string', false),
    ('raw_chamados_suporte', 'data_abertura', 'date', false),
    ('raw_chamados_suporte', 'tipo_chamado', 'string', false),
    ('raw_chamados_suporte', 'prioridade', 'string', false),
    ('raw_churn_target', 'id_cliente', 'string', true),
    ('raw_churn_target', 'churn_status', 'int', false)
) AS declared (target_table, field, column_type, is_id)
