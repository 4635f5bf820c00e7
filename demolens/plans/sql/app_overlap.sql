WITH merged AS (
    SELECT uid, bundle, age, bracket, seen_at, min(loaded_at) AS loaded_at
    FROM good WHERE period = DATE '2025-12-01' AND bracket IS NOT NULL
    GROUP BY uid, bundle, age, bracket, country, seen_at
),
latest AS (
    SELECT uid, bundle, bracket FROM (
        SELECT *, row_number() OVER (PARTITION BY uid, bundle ORDER BY seen_at DESC, loaded_at DESC, age DESC) AS rn FROM merged)
    WHERE rn = 1
),
reach AS (SELECT bundle, count(*) AS users FROM latest GROUP BY bundle)
SELECT a.bundle, b.bundle, any_value(ra.users), any_value(rb.users), count(*),
       count(*) FILTER (WHERE a.bracket = b.bracket), count(*) FILTER (WHERE a.bracket = b.bracket) / count(*)::DOUBLE
FROM latest a JOIN latest b ON a.uid = b.uid AND a.bundle < b.bundle
JOIN reach ra ON ra.bundle = a.bundle JOIN reach rb ON rb.bundle = b.bundle
GROUP BY a.bundle, b.bundle
