-- The names of the model's inputs.
SELECT column_name AS feature
FROM (DESCRIBE FROM {model_frame})
WHERE feature NOT IN ('customer_id', 'churn_status')
