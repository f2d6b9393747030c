WITH
measured AS (FROM {mart_values} WHERE value IS NOT NULL),
ranges AS (
    SELECT
        feature,
        if(min(value) = max(value), 0.5, 0) AS margin,
        min(value) - margin AS lo,
        max(value) + margin AS hi
    FROM measured
    GROUP BY feature
),
binned AS (
    SELECT feature, value, least(30, floor(30 * (value - lo) / (hi - lo)) + 1)::INT AS bin
    FROM measured
    JOIN ranges USING (feature)
)
SELECT
    feature, bin,
    lo + (bin - 1) * (hi - lo) / 30 AS bin_lower,
    if(bin = 30, hi, lo + bin * (hi - lo) / 30) AS bin_upper,
    count(value) AS n
FROM (SELECT *, unnest(range(1, 31))::INT AS bin FROM ranges)
LEFT JOIN binned USING (feature, bin)
GROUP BY feature, bin, lo, hi
