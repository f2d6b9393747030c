-- The records that can be loaded, with the columns of all four raw tables.
SELECT
    record_id, batch_no, received_at, target_table,
    unnest(from_json(body, '{
        "id_cliente": "VARCHAR", "nome_empresa": "VARCHAR", "plano": "VARCHAR",
        "mrr_raw": "VARCHAR", "data_contrato": "DATE",
        "id_log": "VARCHAR", "data_log": "DATE", "feature_usada": "VARCHAR",
        "minutos_na_feature": "INT",
        "id_chamado": "VARCHAR", "data_abertura": "DATE", "tipo_chamado": "VARCHAR",
        "prioridade": "VARCHAR",
        "churn_status": "INT"
    }'))
FROM {parsed_records}
WHERE record_id IN (SELECT record_id FROM {landing_validation} WHERE status = 'ok')
