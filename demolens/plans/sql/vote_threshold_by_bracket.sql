WITH t AS (SELECT * FROM (VALUES (66), (68), (70), (72), (74), (76), (78), (80), (82)) v(threshold_pct)),
checked AS (
    SELECT w.uid, w.bracket, w.score, p.true_bracket
    FROM dec_winners w LEFT JOIN panel_truth p ON p.uid = w.uid AND p.true_bracket IS NOT NULL
),
c AS (
    SELECT b.bracket, t.threshold_pct,
           count(j.uid) AS labelled,
           count(*) FILTER (WHERE j.true_bracket = j.bracket) / nullif(count(j.true_bracket), 0) AS accuracy
    FROM brackets b CROSS JOIN t
    LEFT JOIN checked j ON j.bracket = b.bracket AND round(j.score, 6) > t.threshold_pct / 100.0
    GROUP BY b.bracket, t.threshold_pct
)
SELECT bracket, threshold_pct, CAST(labelled AS BIGINT) AS labelled, accuracy FROM (
    SELECT *, row_number() OVER (PARTITION BY bracket ORDER BY labelled DESC, threshold_pct ASC) AS rn
    FROM c WHERE accuracy IS NOT NULL AND round(accuracy, 6) >= 0.75)
WHERE rn = 1
