WITH
snapshots AS (
    SELECT
        as_of <> {as_of} AS is_base,
        ifnull(COLUMNS([
            'mrr', 'customer_tenure_days', 'total_tickets', 'total_critical_tickets',
            'tickets_last_30d', 'total_logins', 'total_minutes', 'avg_session_minutes',
            'distinct_features_used', 'days_since_last_login'
        ]), 0)::DOUBLE
    FROM {kpi_snapshot_backfill}
    WHERE as_of IN ({as_of}, last_day({as_of} - INTERVAL 3 MONTH))
),
measured AS (UNPIVOT snapshots ON COLUMNS(* EXCLUDE is_base) INTO NAME feature VALUE value),
cuts AS (
    SELECT
        feature, n_base, n_current,
        list_distinct([sorted[(k * n_base + 9) // 10] FOR k IN range(1, 10)]) AS points
    FROM (
        SELECT
            feature,
            count(*) FILTER (is_base) AS n_base,
            count(*) FILTER (NOT is_base) AS n_current,
            list(value ORDER BY value) FILTER (is_base) AS sorted
        FROM {model_inputs}
        LEFT JOIN measured USING (feature)
        GROUP BY feature
    )
),
binned AS (
    SELECT feature, is_base, len([point FOR point IN points IF point < value]) AS bin
    FROM measured
    JOIN cuts USING (feature)
),
shares AS (
    SELECT
        feature, n_base, n_current,
        (count(*) FILTER (is_base) + 0.5) / (n_base + 0.5 * n_bins) AS earlier,
        (count(*) FILTER (NOT is_base) + 0.5) / (n_current + 0.5 * n_bins) AS later
    FROM (SELECT *, len(points) + 1 AS n_bins, unnest(range(len(points) + 1)) AS bin FROM cuts)
    LEFT JOIN binned USING (feature, bin)
    GROUP BY feature, n_base, n_current, n_bins, bin
)
SELECT
    feature, n_base, n_current,
    if(least(n_base, n_current) > 0, count(*), NULL)::INT AS n_bins,
    if(least(n_base, n_current) > 0, sum((later - earlier) * ln(later / earlier)), NULL) AS psi
FROM shares
GROUP BY feature, n_base, n_current
