WITH
guessed AS (SELECT churn_status, (days_since_last_login > 30)::INT AS guess FROM {model_frame}),
classes AS (
    SELECT
        class::VARCHAR AS label,
        ifnull(avg((churn_status = class)::INT) FILTER (guess = class), 0) AS p,
        ifnull(avg((guess = class)::INT) FILTER (churn_status = class), 0) AS r,
        if(p + r > 0, 2 * p * r / (p + r), 0) AS f,
        count(*) FILTER (churn_status = class) AS n
    FROM range(2) AS classes (class)
    LEFT JOIN guessed ON class IN (churn_status, guess)
    GROUP BY class
)
SELECT *, (SELECT ifnull(avg((churn_status = guess)::INT), 0) FROM guessed) AS accuracy
FROM (
    FROM classes
    UNION ALL
    SELECT 'macro_avg', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM classes
    UNION ALL
    SELECT 'weighted_avg', sum(n * COLUMNS(['p', 'r', 'f'])) / greatest(sum(n), 1), sum(n)::BIGINT
    FROM classes
) AS report (label, "precision", recall, f1, support)
