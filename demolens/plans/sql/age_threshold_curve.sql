WITH prior AS (
    SELECT p18 AS q18, p25 AS q25, p35 AS q35, p45 AS q45, p55 AS q55, p65 AS q65
    FROM report_marginals WHERE file_name = 'acc_check_251231.tsv' AND filename = 'age_demo_251231_us'
    LIMIT 1
),
s AS (
    SELECT substr(filename, 5, 2) AS bracket, CAST(right(filename, 2) AS INT) AS threshold_pct, cnt,
           p18, p25, p35, p45, p55, p65
    FROM report_marginals
    WHERE file_name = 'acc_check_251231.tsv'
      AND regexp_full_match(filename, 'age_(18|25|35|45|55|65)_[0-9]{6}_[0-9]{2}')
      AND try_strptime('20' || substr(filename, 8, 6), '%Y%m%d') IS NOT NULL
)
SELECT bracket, threshold_pct, cnt,
       CASE bracket WHEN '18' THEN p18 WHEN '25' THEN p25 WHEN '35' THEN p35 WHEN '45' THEN p45 WHEN '55' THEN p55 ELSE p65 END AS accuracy,
       CASE bracket WHEN '18' THEN p18 * q18 WHEN '25' THEN p25 * q25 WHEN '35' THEN p35 * q35
            WHEN '45' THEN p45 * q45 WHEN '55' THEN p55 * q55 ELSE p65 * q65 END
         / nullif(p18 * q18 + p25 * q25 + p35 * q35 + p45 * q45 + p55 * q55 + p65 * q65, 0) AS recall
FROM s LEFT JOIN prior ON TRUE
