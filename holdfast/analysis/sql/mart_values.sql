-- One row per customer and numeric measure of the mart, nulls included.
-- A customer of nulls alone keeps every measure listed when the mart is empty.
FROM (
    SELECT
        customer_id, churn_status,
        COLUMNS(* EXCLUDE (
            customer_id, plan, contract_date, used_financial_features_flag, churn_status
        ))::DOUBLE
    FROM (FROM {analysis_frame} UNION ALL BY NAME SELECT NULL AS customer_id)
)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (customer_id, churn_status))))
