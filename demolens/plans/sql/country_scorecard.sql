WITH u AS (
    SELECT uid, arg_min(country, (-epoch_us(seen_at), -epoch_us(loaded_at), country)) AS country
    FROM (SELECT uid, bundle, age, country, seen_at, min(loaded_at) AS loaded_at FROM good
          WHERE country IS NOT NULL AND seen_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
          GROUP BY uid, bundle, age, country, seen_at)
    GROUP BY uid
),
cells AS (
    SELECT u.country, p.attribute, p.label, p.source, count(*) AS coverage, count(k.uid) AS matched,
           count(*) FILTER (WHERE p.label = CASE p.attribute WHEN 'gender' THEN k.true_gender ELSE k.true_bracket END)
               / nullif(count(k.uid), 0) AS accuracy
    FROM dec_profile p LEFT JOIN u USING (uid) LEFT JOIN dec_known k ON k.uid = p.uid
    GROUP BY u.country, p.attribute, p.label, p.source
)
SELECT * FROM cells
UNION ALL
SELECT country, attribute, NULL, NULL, sum(coverage)::BIGINT, sum(matched)::BIGINT,
       sum(accuracy * coverage) / nullif(sum(coverage) FILTER (WHERE accuracy IS NOT NULL), 0)
FROM cells GROUP BY country, attribute
