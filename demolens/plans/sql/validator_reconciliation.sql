WITH claims AS (
    SELECT filename,
           CASE
             WHEN regexp_full_match(filename, 'bndle_(.+)_(18|25|35|45|55|65)') THEN right(filename, 2)
             WHEN regexp_full_match(filename, 'age_(18|25|35|45|55|65)_samp') THEN substr(filename, 5, 2)
             WHEN regexp_full_match(filename, 'age_(18|25|35|45|55|65)_[0-9]{6}_[0-9]{2}') AND try_strptime('20' || substr(filename, 8, 6), '%Y%m%d') IS NOT NULL THEN substr(filename, 5, 2)
             WHEN regexp_full_match(filename, 'label_[0-9]{2}_(18|25|35|45|55|65)') THEN right(filename, 2)
             WHEN regexp_full_match(filename, 'profile_(18|25|35|45|55|65)_(cs|pred)') THEN substr(filename, 9, 2)
             WHEN regexp_full_match(filename, 'gender_[0-9]{6}_[fm]_[a-z]{2}_[0-9]{2}') AND try_strptime('20' || substr(filename, 8, 6), '%Y%m%d') IS NOT NULL THEN substr(filename, 15, 1)
             WHEN regexp_full_match(filename, 'profile_[fm]_(cs|pred)') THEN substr(filename, 9, 1)
           END AS cls
    FROM (SELECT filename FROM report_rows WHERE file_name = 'acc_check_251231.tsv')
),
rep AS (
    SELECT r.filename, r.cnt AS reported_cnt, c.cls,
           CASE c.cls WHEN 'f' THEN r.f WHEN 'm' THEN r.m WHEN '18' THEN r.p18 WHEN '25' THEN r.p25 WHEN '35' THEN r.p35
                WHEN '45' THEN r.p45 WHEN '55' THEN r.p55 WHEN '65' THEN r.p65 END AS reported_accuracy
    FROM report_marginals r JOIN claims c USING (filename)
    WHERE r.file_name = 'acc_check_251231.tsv' AND c.cls IS NOT NULL
),
pa AS (
    SELECT a.filename, a.cnt AS panel_cnt,
           CASE rep.cls
             WHEN 'f' THEN a.nf / nullif(a.cnt, 0) WHEN 'm' THEN a.nm / nullif(a.cnt, 0)
             ELSE (a.nf / nullif(a.cnt, 0)) * (CASE WHEN a.cnt > 0 THEN coalesce(
                      CASE rep.cls WHEN '18' THEN a.nf18 WHEN '25' THEN a.nf25 WHEN '35' THEN a.nf35 WHEN '45' THEN a.nf45 WHEN '55' THEN a.nf55 ELSE a.nf65 END
                      / nullif(a.nf, 0), 0.0) END)
                + (a.nm / nullif(a.cnt, 0)) * (CASE WHEN a.cnt > 0 THEN coalesce(
                      CASE rep.cls WHEN '18' THEN a.nm18 WHEN '25' THEN a.nm25 WHEN '35' THEN a.nm35 WHEN '45' THEN a.nm45 WHEN '55' THEN a.nm55 ELSE a.nm65 END
                      / nullif(a.nm, 0), 0.0) END)
           END AS panel_accuracy
    FROM dec_audit a JOIN rep USING (filename)
)
SELECT rep.filename, rep.reported_cnt, CAST(pa.panel_cnt AS BIGINT) AS panel_cnt, rep.reported_accuracy, pa.panel_accuracy,
       pa.panel_accuracy - rep.reported_accuracy AS difference
FROM rep JOIN pa USING (filename)
