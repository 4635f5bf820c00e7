WITH p AS (
    SELECT l.uid, l.attribute, l.label, l.score,
           CASE l.attribute WHEN 'gender' THEN t.true_gender WHEN 'age' THEN t.true_bracket END AS true_class
    FROM latest_predictions l LEFT JOIN panel_truth t ON t.uid = l.uid
    WHERE l.period = DATE '2025-12-01'
),
classes AS (
    SELECT * FROM (VALUES ('gender', 'f'), ('gender', 'm'), ('age', '18'), ('age', '25'), ('age', '35'),
                          ('age', '45'), ('age', '55'), ('age', '65')) v(attribute, class)
),
t AS (SELECT range AS threshold_pct FROM range(50, 100, 5)),
c AS (
    SELECT k.attribute, k.class, t.threshold_pct,
           CAST(count(p.uid) AS BIGINT) AS predicted,
           CAST(count(p.true_class) AS BIGINT) AS matched,
           CAST(count(*) FILTER (WHERE p.true_class = p.label) AS BIGINT) AS correct
    FROM classes k CROSS JOIN t
    LEFT JOIN p ON p.attribute = k.attribute AND p.label = k.class AND round(p.score, 6) > t.threshold_pct / 100.0
    GROUP BY k.attribute, k.class, t.threshold_pct
),
rel AS (SELECT attribute, true_class AS class, count(*) AS relevant FROM p WHERE true_class IS NOT NULL GROUP BY attribute, true_class)
SELECT c.attribute, c.class, CAST(c.threshold_pct AS INT) AS threshold_pct, c.predicted, c.matched, c.correct,
       c.correct / nullif(c.matched, 0) AS precision, c.correct / nullif(rel.relevant, 0) AS recall
FROM c LEFT JOIN rel USING (attribute, class)
