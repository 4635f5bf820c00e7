WITH n AS (SELECT DISTINCT filename FROM report_rows),
f AS (
    SELECT filename,
           CASE
             WHEN regexp_full_match(filename, 'bndle_(.+)_(18|25|35|45|55|65)') THEN 'bndle'
             WHEN regexp_full_match(filename, 'age_(18|25|35|45|55|65)_samp') THEN 'sample'
             WHEN regexp_full_match(filename, 'age_demo_([0-9]{6})_([a-z]{2})')
                  AND try_strptime('20' || regexp_extract(filename, '^age_demo_([0-9]{6})_', 1), '%Y%m%d') IS NOT NULL THEN 'population'
             WHEN regexp_full_match(filename, 'age_(18|25|35|45|55|65)_([0-9]{6})_([0-9]{2})')
                  AND try_strptime('20' || regexp_extract(filename, '^age_[0-9]{2}_([0-9]{6})_', 1), '%Y%m%d') IS NOT NULL THEN 'age_pred'
             WHEN regexp_full_match(filename, 'gender_([0-9]{6})_([fm])_([a-z]{2})_([0-9]{2})')
                  AND try_strptime('20' || regexp_extract(filename, '^gender_([0-9]{6})_', 1), '%Y%m%d') IS NOT NULL THEN 'gender_pred'
             WHEN regexp_full_match(filename, 'label_([0-9]{2})_(18|25|35|45|55|65)') THEN 'vote'
             WHEN regexp_full_match(filename, 'profile_(18|25|35|45|55|65|f|m)_(cs|pred)') THEN 'profile'
           END AS family
    FROM n
)
SELECT filename, family,
       CASE family
         WHEN 'bndle' THEN regexp_extract(filename, '^bndle_(.+)_(18|25|35|45|55|65)$', 2)
         WHEN 'sample' THEN regexp_extract(filename, '^age_([0-9]{2})_', 1)
         WHEN 'age_pred' THEN regexp_extract(filename, '^age_([0-9]{2})_', 1)
         WHEN 'vote' THEN regexp_extract(filename, '_([0-9]{2})$', 1)
         WHEN 'profile' THEN CASE WHEN regexp_full_match(filename, 'profile_(18|25|35|45|55|65)_(cs|pred)') THEN regexp_extract(filename, '^profile_([0-9]{2})_', 1) END
       END AS bracket,
       CASE family
         WHEN 'gender_pred' THEN regexp_extract(filename, '^gender_[0-9]{6}_([fm])_', 1)
         WHEN 'profile' THEN CASE WHEN regexp_full_match(filename, 'profile_[fm]_(cs|pred)') THEN substr(filename, 9, 1) END
       END AS gender,
       CASE family
         WHEN 'population' THEN CAST(strptime('20' || regexp_extract(filename, '^age_demo_([0-9]{6})_', 1), '%Y%m%d') AS DATE)
         WHEN 'age_pred' THEN CAST(strptime('20' || regexp_extract(filename, '^age_[0-9]{2}_([0-9]{6})_', 1), '%Y%m%d') AS DATE)
         WHEN 'gender_pred' THEN CAST(strptime('20' || regexp_extract(filename, '^gender_([0-9]{6})_', 1), '%Y%m%d') AS DATE)
       END AS report_date,
       CASE family
         WHEN 'population' THEN regexp_extract(filename, '_([a-z]{2})$', 1)
         WHEN 'gender_pred' THEN regexp_extract(filename, '^gender_[0-9]{6}_[fm]_([a-z]{2})_', 1)
       END AS country,
       CASE family
         WHEN 'age_pred' THEN CAST(right(filename, 2) AS INT)
         WHEN 'gender_pred' THEN CAST(right(filename, 2) AS INT)
         WHEN 'vote' THEN CAST(substr(filename, 7, 2) AS INT)
       END AS threshold_pct,
       CASE family WHEN 'bndle' THEN regexp_extract(filename, '^bndle_(.+)_(18|25|35|45|55|65)$', 1) END AS bundle,
       CASE family WHEN 'profile' THEN regexp_extract(filename, '_(cs|pred)$', 1) END AS source
FROM f
