WITH merged AS (
    SELECT uid, country, seen_at, min(loaded_at) AS loaded_at
    FROM good WHERE seen_at < TIMESTAMPTZ '2026-01-01 00:00:00+00' AND country IS NOT NULL
    GROUP BY uid, bundle, age, country, seen_at
),
countries AS (
    SELECT uid, country FROM (
        SELECT *, row_number() OVER (PARTITION BY uid ORDER BY seen_at DESC, loaded_at DESC, country) AS rn FROM merged)
    WHERE rn = 1
),
users AS (
    SELECT p.uid, any_value(c.country) AS country, max(p.label) FILTER (WHERE p.attribute = 'age') AS bracket,
           max(p.label) FILTER (WHERE p.attribute = 'gender') AS gender
    FROM dec_profile p LEFT JOIN countries c ON c.uid = p.uid GROUP BY p.uid
),
seen AS (
    SELECT g.bundle, u.* FROM users u JOIN good g ON g.uid = u.uid WHERE g.period = DATE '2025-12-01'
)
SELECT concat_ws(',', CASE WHEN grouping(country) = 0 THEN 'country' END, CASE WHEN grouping(bracket) = 0 THEN 'bracket' END,
                 CASE WHEN grouping(gender) = 0 THEN 'gender' END),
       NULL, country, bracket, gender, count(*)
FROM users GROUP BY CUBE (country, bracket, gender) HAVING count(*) > 0
UNION ALL
SELECT concat_ws(',', 'bundle', CASE WHEN grouping(country) = 0 THEN 'country' END, CASE WHEN grouping(bracket) = 0 THEN 'bracket' END,
                 CASE WHEN grouping(gender) = 0 THEN 'gender' END),
       bundle, country, bracket, gender, count(DISTINCT uid)
FROM seen GROUP BY bundle, CUBE (country, bracket, gender)
