WITH r AS (
    SELECT *, CAST(date_trunc('month', seen_day) AS DATE) AS period FROM raw_obs
)
SELECT period,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(DISTINCT (uid, bundle, age, country, seen_at)) AS BIGINT) AS copies,
       CAST(count(*) FILTER (WHERE bundle IS NULL OR bundle = '') AS BIGINT) AS bad_bundle,
       CAST(count(*) FILTER (WHERE age IS NULL) AS BIGINT) AS null_age,
       CAST(count(*) FILTER (WHERE age IS NOT NULL AND (age < 13 OR age > 99)) AS BIGINT) AS bad_age,
       CAST(count(*) FILTER (WHERE age BETWEEN 13 AND 17) AS BIGINT) AS under_18,
       CAST(count(*) FILTER (WHERE CAST(loaded_at AT TIME ZONE 'UTC' AS TIMESTAMP) >= CAST(period + INTERVAL 1 MONTH AS TIMESTAMP)) AS BIGINT) AS late,
       CAST(count(DISTINCT uid) AS BIGINT) AS users
FROM r GROUP BY period
