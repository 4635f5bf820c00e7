WITH g AS (
    SELECT label, score FROM latest_predictions WHERE period = DATE '2025-12-01' AND attribute = 'gender'
),
t AS (SELECT * FROM (VALUES (65), (70), (75), (80), (85), (90)) v(threshold_pct)),
counts AS (
    SELECT x.gender, t.threshold_pct, count(g.label) AS predictions
    FROM (VALUES ('f'), ('m')) x(gender) CROSS JOIN t
    LEFT JOIN g ON g.label = x.gender AND round(g.score, 6) > t.threshold_pct / 100.0
    GROUP BY x.gender, t.threshold_pct
),
acc AS (
    SELECT substr(filename, 15, 1) AS gender, CAST(right(filename, 2) AS INT) AS threshold_pct,
           CASE substr(filename, 15, 1) WHEN 'f' THEN f ELSE m END AS accuracy
    FROM report_rows
    WHERE file_name = 'acc_check_251231.tsv' AND regexp_full_match(filename, 'gender_251231_[fm]_us_[0-9]{2}')
),
ok AS (
    SELECT c.gender, c.threshold_pct, c.predictions, a.accuracy
    FROM counts c JOIN acc a USING (gender, threshold_pct)
    WHERE a.accuracy IS NOT NULL AND round(a.accuracy, 6) >= 0.75
)
SELECT gender, threshold_pct, CAST(predictions AS BIGINT) AS predictions, accuracy FROM (
    SELECT *, row_number() OVER (PARTITION BY gender ORDER BY predictions DESC, threshold_pct ASC) AS rn FROM ok)
WHERE rn = 1
