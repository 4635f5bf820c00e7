WITH clean AS (
    SELECT uid, bracket, CAST(seen_at AT TIME ZONE 'UTC' AS DATE) AS day,
           min(CAST(loaded_at AT TIME ZONE 'UTC' AS TIMESTAMP)) AS loaded
    FROM good WHERE bracket IS NOT NULL
    GROUP BY uid, bundle, age, bracket, country, seen_at
),
t AS (SELECT *, loaded < CAST(day + 1 AS TIMESTAMP) + INTERVAL 48 HOUR AS on_time FROM clean)
SELECT day, bracket, CAST(count(*) FILTER (WHERE on_time) AS BIGINT) AS declarations,
       CAST(count(DISTINCT CASE WHEN on_time THEN uid END) AS BIGINT) AS users,
       CAST(count(*) FILTER (WHERE NOT on_time) AS BIGINT) AS late_dropped
FROM t GROUP BY day, bracket
