FROM raw_chamados_suporte
UNION ALL
SELECT id_chamado, id_cliente, data_abertura, tipo_chamado, prioridade
FROM {accepted_records}
WHERE target_table = 'raw_chamados_suporte'
