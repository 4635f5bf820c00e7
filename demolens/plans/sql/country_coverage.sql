WITH u AS (
    SELECT uid, arg_min(country, (-epoch_us(seen_at), -epoch_us(loaded_at), country)) AS country
    FROM good WHERE country IS NOT NULL AND seen_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
    GROUP BY uid
)
SELECT u.country, p.attribute, p.label, p.source, CAST(count(*) AS BIGINT) AS users
FROM dec_profile p LEFT JOIN u USING (uid)
GROUP BY u.country, p.attribute, p.label, p.source
