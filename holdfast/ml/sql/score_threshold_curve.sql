WITH flagged AS (
    SELECT DISTINCT
        dense_rank() OVER at_or_above AS step,
        threshold,
        count(*) FILTER (churn_status = 1) OVER at_or_above AS tp,
        count(*) FILTER (churn_status = 0) OVER at_or_above AS fp,
        count(*) FILTER (churn_status = 1) OVER () - tp AS fn,
        count(*) FILTER (churn_status = 0) OVER () - fp AS tn
    FROM (SELECT *, days_since_last_login / (total_logins + 1) AS threshold FROM {model_frame})
    WINDOW at_or_above AS (ORDER BY threshold DESC)
)
SELECT
    *,
    tp / (tp + fp) AS "precision",
    tp / nullif(tp + fn, 0) AS recall,
    fp / nullif(fp + tn, 0) AS false_positive_rate,
    recall * (tp + fp + fn + tn) / (tp + fp) AS lift
FROM flagged
