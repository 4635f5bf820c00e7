WITH s AS (
    SELECT right(left(filename, 6), 2) AS bracket, cnt, p18, p25, p35, p45, p55, p65
    FROM report_marginals
    WHERE file_name = 'acc_check_251231.tsv' AND regexp_full_match(filename, 'age_(18|25|35|45|55|65)_samp')
),
den AS (
    SELECT CASE WHEN count(*) FILTER (WHERE cnt * p18 IS NULL) = 0 THEN sum(cnt * p18) END AS d18,
           CASE WHEN count(*) FILTER (WHERE cnt * p25 IS NULL) = 0 THEN sum(cnt * p25) END AS d25,
           CASE WHEN count(*) FILTER (WHERE cnt * p35 IS NULL) = 0 THEN sum(cnt * p35) END AS d35,
           CASE WHEN count(*) FILTER (WHERE cnt * p45 IS NULL) = 0 THEN sum(cnt * p45) END AS d45,
           CASE WHEN count(*) FILTER (WHERE cnt * p55 IS NULL) = 0 THEN sum(cnt * p55) END AS d55,
           CASE WHEN count(*) FILTER (WHERE cnt * p65 IS NULL) = 0 THEN sum(cnt * p65) END AS d65
    FROM s
),
own AS (
    SELECT bracket, cnt,
           CASE bracket WHEN '18' THEN p18 WHEN '25' THEN p25 WHEN '35' THEN p35 WHEN '45' THEN p45 WHEN '55' THEN p55 ELSE p65 END AS precision,
           CASE bracket WHEN '18' THEN d18 WHEN '25' THEN d25 WHEN '35' THEN d35 WHEN '45' THEN d45 WHEN '55' THEN d55 ELSE d65 END AS d
    FROM s CROSS JOIN den
)
SELECT bracket, cnt, precision, cnt * precision / nullif(d, 0) AS recall FROM own
