WITH s AS (
    SELECT file_name, cnt,
           CASE substr(filename, 9, 2) WHEN '18' THEN p18 WHEN '25' THEN p25 WHEN '35' THEN p35
                WHEN '45' THEN p45 WHEN '55' THEN p55 ELSE p65 END AS accuracy
    FROM report_marginals WHERE regexp_full_match(filename, 'profile_(18|25|35|45|55|65)_(cs|pred)')
)
SELECT file_name,
       sum(accuracy * cnt) FILTER (WHERE accuracy IS NOT NULL) / nullif(sum(cnt) FILTER (WHERE accuracy IS NOT NULL), 0) AS overall,
       CAST(coalesce(sum(cnt) FILTER (WHERE accuracy IS NOT NULL), 0) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE accuracy IS NOT NULL) AS BIGINT) AS segments
FROM s GROUP BY file_name
