WITH r AS (
    SELECT filename, cnt,
           CASE
             WHEN regexp_full_match(filename, 'bndle_(.+)_(18|25|35|45|55|65)') THEN 'bndle'
             WHEN regexp_full_match(filename, 'age_(18|25|35|45|55|65)_samp') THEN 'sample'
             WHEN regexp_full_match(filename, 'age_demo_[0-9]{6}_[a-z]{2}') AND try_strptime('20' || substr(filename, 10, 6), '%Y%m%d') IS NOT NULL THEN 'population'
             WHEN regexp_full_match(filename, 'age_(18|25|35|45|55|65)_[0-9]{6}_[0-9]{2}') AND try_strptime('20' || substr(filename, 8, 6), '%Y%m%d') IS NOT NULL THEN 'age_pred'
             WHEN regexp_full_match(filename, 'gender_[0-9]{6}_[fm]_[a-z]{2}_[0-9]{2}') AND try_strptime('20' || substr(filename, 8, 6), '%Y%m%d') IS NOT NULL THEN 'gender_pred'
             WHEN regexp_full_match(filename, 'label_[0-9]{2}_(18|25|35|45|55|65)') THEN 'vote'
             WHEN regexp_full_match(filename, 'profile_(18|25|35|45|55|65|f|m)_(cs|pred)') THEN 'profile'
           END AS family
    FROM report_rows WHERE file_name = 'acc_check_251231.tsv'
)
SELECT family, CAST(rk AS INT) AS rank, filename, cnt FROM (
    SELECT *, row_number() OVER (PARTITION BY family ORDER BY cnt DESC NULLS LAST, CAST(filename AS BLOB)) AS rk FROM r)
WHERE rk <= 5
