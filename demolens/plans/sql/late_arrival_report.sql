WITH clean AS (
    SELECT uid, period, min(CAST(loaded_at AT TIME ZONE 'UTC' AS TIMESTAMP)) AS loaded
    FROM good GROUP BY uid, bundle, age, country, seen_at, period
),
late AS (
    SELECT *, CAST(floor((epoch_us(loaded) - epoch_us(CAST(period + INTERVAL 1 MONTH AS TIMESTAMP))) / 86400000000) AS INT) AS days_late
    FROM clean WHERE loaded >= CAST(period + INTERVAL 1 MONTH AS TIMESTAMP)
)
SELECT period, days_late, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT uid) AS BIGINT) AS users
FROM late GROUP BY period, days_late
