WITH t AS (SELECT * FROM (VALUES (66), (68), (70), (72), (74), (76), (78), (80), (82)) v(threshold_pct)),
checked AS (
    SELECT w.uid, w.bracket, w.score, p.true_bracket
    FROM dec_winners w LEFT JOIN panel_truth p ON p.uid = w.uid AND p.true_bracket IS NOT NULL
),
c AS (
    SELECT b.bracket, t.threshold_pct,
           CAST(count(j.uid) AS BIGINT) AS labelled,
           CAST(count(j.true_bracket) AS BIGINT) AS matched,
           CAST(count(*) FILTER (WHERE j.true_bracket = j.bracket) AS BIGINT) AS correct
    FROM brackets b CROSS JOIN t
    LEFT JOIN checked j ON j.bracket = b.bracket AND round(j.score, 6) > t.threshold_pct / 100.0
    GROUP BY b.bracket, t.threshold_pct
)
SELECT bracket, threshold_pct, labelled, matched, correct, correct / nullif(matched, 0) AS accuracy FROM c
