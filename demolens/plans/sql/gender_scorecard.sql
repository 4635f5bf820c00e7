WITH seg AS (
    SELECT substr(filename, 9, 1) AS gender, substr(filename, 11) AS source,
           CASE substr(filename, 9, 1) WHEN 'f' THEN f ELSE m END AS accuracy
    FROM report_rows
    WHERE file_name = 'acc_check_251231.tsv' AND regexp_full_match(filename, 'profile_[fm]_(cs|pred)')
),
rows4 AS (
    SELECT c.class AS gender, c.source, s.accuracy, c.coverage
    FROM dec_counts c LEFT JOIN seg s ON s.gender = c.class AND s.source = c.source
    WHERE c.attribute = 'gender'
)
SELECT * FROM rows4
UNION ALL
SELECT NULL, NULL,
       sum(accuracy * coverage) FILTER (WHERE accuracy IS NOT NULL)
         / nullif(sum(coverage) FILTER (WHERE accuracy IS NOT NULL), 0),
       CAST(sum(coverage) AS BIGINT)
FROM rows4
