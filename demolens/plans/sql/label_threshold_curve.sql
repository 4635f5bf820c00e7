WITH t AS (SELECT * FROM (VALUES (66), (68), (70), (72), (74), (76), (78), (80), (82)) v(threshold_pct)),
cov AS (
    SELECT b.bracket, t.threshold_pct, CAST(count(w.uid) AS BIGINT) AS coverage
    FROM brackets b CROSS JOIN t
    LEFT JOIN dec_winners w ON w.bracket = b.bracket AND round(w.score, 6) > t.threshold_pct / 100.0
    GROUP BY b.bracket, t.threshold_pct
),
acc AS (
    SELECT right(filename, 2) AS bracket, CAST(substr(filename, 7, 2) AS INT) AS threshold_pct,
           CASE right(filename, 2) WHEN '18' THEN p18 WHEN '25' THEN p25 WHEN '35' THEN p35
                WHEN '45' THEN p45 WHEN '55' THEN p55 ELSE p65 END AS accuracy
    FROM report_marginals
    WHERE file_name = 'acc_check_251231.tsv' AND regexp_full_match(filename, 'label_[0-9]{2}_(18|25|35|45|55|65)')
)
SELECT c.bracket, c.threshold_pct, c.coverage, a.accuracy
FROM cov c LEFT JOIN acc a USING (bracket, threshold_pct)
