WITH seg AS (
    SELECT substr(filename, 9, 2) AS bracket, substr(filename, 12) AS source, p18, p25, p35, p45, p55, p65
    FROM report_marginals
    WHERE file_name = 'acc_check_251231.tsv' AND regexp_full_match(filename, 'profile_(18|25|35|45|55|65)_(cs|pred)')
),
rows12 AS (
    SELECT c.class AS bracket, c.source,
           CASE c.class WHEN '18' THEN s.p18 WHEN '25' THEN s.p25 WHEN '35' THEN s.p35
                WHEN '45' THEN s.p45 WHEN '55' THEN s.p55 ELSE s.p65 END AS accuracy,
           c.coverage, s.p18, s.p25, s.p35, s.p45, s.p55, s.p65
    FROM dec_counts c LEFT JOIN seg s ON s.bracket = c.class AND s.source = c.source
    WHERE c.attribute = 'age'
)
SELECT * FROM rows12
UNION ALL
SELECT NULL, NULL,
       sum(accuracy * coverage) FILTER (WHERE accuracy IS NOT NULL)
         / nullif(sum(coverage) FILTER (WHERE accuracy IS NOT NULL), 0),
       CAST(sum(coverage) AS BIGINT), NULL, NULL, NULL, NULL, NULL, NULL
FROM rows12
