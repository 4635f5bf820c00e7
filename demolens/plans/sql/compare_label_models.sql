WITH latest AS (
    SELECT uid, bracket FROM (
        SELECT *, row_number() OVER (PARTITION BY uid ORDER BY seen_at DESC, loaded_at DESC, age DESC, bundle DESC) AS rn
        FROM good WHERE bracket IS NOT NULL AND seen_at < TIMESTAMPTZ '2026-01-01 00:00:00+00')
    WHERE rn = 1
),
labels AS (
    SELECT 'latest_declared' AS model, uid, bracket FROM latest
    UNION ALL
    SELECT 'vote', uid, bracket FROM dec_cs
),
j AS (
    SELECT l.model, l.bracket, p.true_bracket FROM labels l
    LEFT JOIN panel_truth p ON p.uid = l.uid AND p.true_bracket IS NOT NULL
)
SELECT model, CAST(count(*) AS BIGINT) AS labelled, CAST(count(true_bracket) AS BIGINT) AS matched,
       CAST(count(*) FILTER (WHERE true_bracket = bracket) AS BIGINT) AS correct,
       count(*) FILTER (WHERE true_bracket = bracket) / nullif(count(true_bracket), 0) AS accuracy
FROM j GROUP BY model
