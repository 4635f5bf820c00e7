WITH prior AS (
    SELECT p18, p25, p35, p45, p55, p65 FROM report_marginals
    WHERE file_name = 'acc_check_251231.tsv' AND filename = 'age_demo_251231_us' LIMIT 1
),
pan AS (
    SELECT true_bracket AS bracket, count(*) AS n FROM panel_truth
    WHERE country = 'us' AND true_bracket IS NOT NULL GROUP BY true_bracket
),
j AS (
    SELECT b.bracket,
           CASE b.bracket WHEN '18' THEN p18 WHEN '25' THEN p25 WHEN '35' THEN p35 WHEN '45' THEN p45 WHEN '55' THEN p55 ELSE p65 END AS report_share,
           CAST(coalesce(pan.n, 0) AS BIGINT) AS panel_users
    FROM brackets b LEFT JOIN pan USING (bracket) LEFT JOIN prior ON TRUE
)
SELECT bracket, report_share, panel_users, panel_users / nullif(sum(panel_users) OVER (), 0) AS panel_share FROM j
