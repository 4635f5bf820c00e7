report_parts AS (
    SELECT file_name, line_no, string_split(line, chr(9)) AS p
    FROM validator_lines
),
report_typed AS (
    SELECT file_name, line_no,
           CASE WHEN lower(p[1]) IN ('nan', '') THEN NULL ELSE p[1] END AS app_id,
           p[2] AS filename,
           CASE WHEN regexp_full_match(p[3], '\s*[0-9]+\s*') THEN TRY_CAST(trim(p[3]) AS BIGINT) END AS cnt,
           CASE WHEN isfinite(TRY_CAST(trim(p[4]) AS DOUBLE)) THEN TRY_CAST(trim(p[4]) AS DOUBLE) END AS f,
           CASE WHEN isfinite(TRY_CAST(trim(p[5]) AS DOUBLE)) THEN TRY_CAST(trim(p[5]) AS DOUBLE) END AS m,
           CASE WHEN isfinite(TRY_CAST(trim(p[6]) AS DOUBLE)) THEN TRY_CAST(trim(p[6]) AS DOUBLE) END AS f18,
           CASE WHEN isfinite(TRY_CAST(trim(p[7]) AS DOUBLE)) THEN TRY_CAST(trim(p[7]) AS DOUBLE) END AS f25,
           CASE WHEN isfinite(TRY_CAST(trim(p[8]) AS DOUBLE)) THEN TRY_CAST(trim(p[8]) AS DOUBLE) END AS f35,
           CASE WHEN isfinite(TRY_CAST(trim(p[9]) AS DOUBLE)) THEN TRY_CAST(trim(p[9]) AS DOUBLE) END AS f45,
           CASE WHEN isfinite(TRY_CAST(trim(p[10]) AS DOUBLE)) THEN TRY_CAST(trim(p[10]) AS DOUBLE) END AS f55,
           CASE WHEN isfinite(TRY_CAST(trim(p[11]) AS DOUBLE)) THEN TRY_CAST(trim(p[11]) AS DOUBLE) END AS f65,
           CASE WHEN isfinite(TRY_CAST(trim(p[12]) AS DOUBLE)) THEN TRY_CAST(trim(p[12]) AS DOUBLE) END AS m18,
           CASE WHEN isfinite(TRY_CAST(trim(p[13]) AS DOUBLE)) THEN TRY_CAST(trim(p[13]) AS DOUBLE) END AS m25,
           CASE WHEN isfinite(TRY_CAST(trim(p[14]) AS DOUBLE)) THEN TRY_CAST(trim(p[14]) AS DOUBLE) END AS m35,
           CASE WHEN isfinite(TRY_CAST(trim(p[15]) AS DOUBLE)) THEN TRY_CAST(trim(p[15]) AS DOUBLE) END AS m45,
           CASE WHEN isfinite(TRY_CAST(trim(p[16]) AS DOUBLE)) THEN TRY_CAST(trim(p[16]) AS DOUBLE) END AS m55,
           CASE WHEN isfinite(TRY_CAST(trim(p[17]) AS DOUBLE)) THEN TRY_CAST(trim(p[17]) AS DOUBLE) END AS m65
    FROM report_parts
    WHERE len(p) = 17 AND p[2] NOT IN ('filename', '')
),
report_rows AS (
    SELECT * EXCLUDE (rn, line_no),
           make_date(2000 + CAST(substr(file_name, 11, 2) AS INT), CAST(substr(file_name, 13, 2) AS INT), 1) AS period
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY file_name, filename
            ORDER BY cnt DESC NULLS LAST, line_no) AS rn
        FROM report_typed)
    WHERE rn = 1
),
report_marginals AS (
    SELECT *,
           f * f18 + m * m18 AS p18, f * f25 + m * m25 AS p25, f * f35 + m * m35 AS p35,
           f * f45 + m * m45 AS p45, f * f55 + m * m55 AS p55, f * f65 + m * m65 AS p65
    FROM report_rows
),
app_segments AS (
    SELECT *, substr(filename, 7, greatest(length(filename) - 9, 0)) AS bundle,
           right(filename, 2) AS bracket,
           CASE right(filename, 2) WHEN '18' THEN p18 WHEN '25' THEN p25 WHEN '35' THEN p35
                WHEN '45' THEN p45 WHEN '55' THEN p55 WHEN '65' THEN p65 END AS accuracy
    FROM report_marginals
    WHERE starts_with(filename, 'bndle_') AND right(filename, 2) IN ('18', '25', '35', '45', '55', '65')
),
app_ratings AS (
    SELECT file_name, period, bundle, bracket,
           CASE bracket
                WHEN '18' THEN p18 + 0.2 * p25
                WHEN '25' THEN p25 + 0.2 * (p18 + p35)
                WHEN '35' THEN p35 + 0.2 * (p25 + p45)
                WHEN '45' THEN p45 + 0.2 * (p35 + p55)
                WHEN '55' THEN p55 + 0.2 * (p45 + p65)
                WHEN '65' THEN p65 + 0.2 * p55 END AS rating
    FROM app_segments
),
brackets AS (
    SELECT * FROM (VALUES ('18', 0), ('25', 1), ('35', 2), ('45', 3), ('55', 4), ('65', 5)) t(bracket, pos)
),
raw_obs AS (
    SELECT *, CAST(CAST(seen_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS DATE) AS seen_day
    FROM app_observations
),
good AS (
    SELECT uid, bundle, age, country, seen_at, loaded_at, batch_id,
           CASE WHEN age BETWEEN 18 AND 24 THEN '18' WHEN age BETWEEN 25 AND 34 THEN '25'
                WHEN age BETWEEN 35 AND 44 THEN '35' WHEN age BETWEEN 45 AND 54 THEN '45'
                WHEN age BETWEEN 55 AND 64 THEN '55' WHEN age BETWEEN 65 AND 99 THEN '65' END AS bracket,
           CAST(date_trunc('month', seen_day) AS DATE) AS period
    FROM raw_obs
    WHERE bundle IS NOT NULL AND bundle <> '' AND age BETWEEN 13 AND 99
),
latest_scores AS (
    SELECT uid, period, attribute, label, score, model, scored_at
    FROM (SELECT *, row_number() OVER (PARTITION BY uid, period, attribute ORDER BY scored_at DESC) AS rn
          FROM model_scores)
    WHERE rn = 1
),
latest_predictions AS (
    SELECT * FROM latest_scores WHERE label IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)
),
panel_truth AS (
    SELECT uid, country,
           CASE WHEN gender IN ('f', 'm') THEN gender END AS true_gender,
           CASE WHEN age BETWEEN 18 AND 24 THEN '18' WHEN age BETWEEN 25 AND 34 THEN '25'
                WHEN age BETWEEN 35 AND 44 THEN '35' WHEN age BETWEEN 45 AND 54 THEN '45'
                WHEN age BETWEEN 55 AND 64 THEN '55' WHEN age >= 65 THEN '65' END AS true_bracket
    FROM panel_members
),
dec_votes AS (
    SELECT DISTINCT uid, bundle, bracket FROM good
    WHERE bracket IS NOT NULL AND period = DATE '2025-12-01'
),
dec_scores AS (
    SELECT v.uid, v.bracket, round(sum(CAST(r.rating AS DECIMAL(30, 18))), 6)::DOUBLE AS score,
           CAST(count(*) AS BIGINT) AS votes
    FROM dec_votes v JOIN app_ratings r
      ON r.file_name = 'acc_check_251231.tsv' AND r.bundle = v.bundle AND r.bracket = v.bracket
    WHERE r.rating IS NOT NULL
    GROUP BY v.uid, v.bracket
),
dec_winners AS (
    SELECT uid, bracket, score FROM (
        SELECT s.uid, s.bracket, s.score, row_number() OVER (PARTITION BY s.uid ORDER BY s.score DESC, b.pos ASC) AS rn
        FROM dec_scores s JOIN brackets b ON b.bracket = s.bracket)
    WHERE rn = 1
),
dec_cs AS (
    SELECT uid, bracket, score FROM dec_winners WHERE round(score, 6) > 0.66
),
dec_kept AS (
    SELECT uid, attribute, label, score, model
    FROM latest_predictions
    WHERE period = DATE '2025-12-01'
      AND ((attribute = 'gender' AND label IN ('f', 'm') AND round(score, 6) > 0.80)
        OR (attribute = 'age' AND label IN ('18', '25', '35', '45', '55', '65') AND round(score, 6) > 0.65))
),
dec_profile AS (
    SELECT uid, 'age' AS attribute, bracket AS label, 'cs' AS source FROM dec_cs
    UNION ALL
    SELECT uid, attribute, label, 'pred' FROM dec_kept k
    WHERE attribute = 'age' AND NOT EXISTS (SELECT 1 FROM dec_cs c WHERE c.uid = k.uid)
    UNION ALL
    SELECT uid, attribute, label, 'pred' FROM dec_kept WHERE attribute = 'gender'
),
class_source AS (
    SELECT * FROM (VALUES ('gender', 'f'), ('gender', 'm'), ('age', '18'), ('age', '25'), ('age', '35'),
                          ('age', '45'), ('age', '55'), ('age', '65')) t(attribute, class)
    CROSS JOIN (VALUES ('cs'), ('pred')) s(source)
),
dec_counts AS (
    SELECT g.attribute, g.class, g.source, CAST(count(p.uid) AS BIGINT) AS coverage
    FROM class_source g LEFT JOIN dec_profile p
      ON p.attribute = g.attribute AND p.label = g.class AND p.source = g.source
    GROUP BY g.attribute, g.class, g.source
),
dec_matrix AS (
    SELECT c.class AS bracket, c.source, c.coverage AS n, s.p18, s.p25, s.p35, s.p45, s.p55, s.p65
    FROM dec_counts c
    LEFT JOIN (
        SELECT substr(filename, 9, 2) AS bracket, substr(filename, 12) AS source, p18, p25, p35, p45, p55, p65
        FROM report_marginals
        WHERE file_name = 'acc_check_251231.tsv' AND regexp_full_match(filename, 'profile_(18|25|35|45|55|65)_(cs|pred)')
    ) s ON s.bracket = c.class AND s.source = c.source
    WHERE c.attribute = 'age'
),
dec_long AS (
    SELECT m.bracket, m.source, b.bracket AS true_bracket, m.n,
           CASE b.bracket WHEN '18' THEN m.p18 WHEN '25' THEN m.p25 WHEN '35' THEN m.p35
                WHEN '45' THEN m.p45 WHEN '55' THEN m.p55 ELSE m.p65 END AS p,
           nj.n AS nj, (SELECT sum(n) FROM dec_matrix) AS t
    FROM dec_matrix m CROSS JOIN brackets b
    JOIN dec_matrix nj ON nj.bracket = b.bracket AND nj.source = m.source
),
dec_members AS (
    SELECT DISTINCT 'bndle_' || bundle || '_' || bracket AS filename, uid
    FROM good WHERE period = DATE '2025-12-01' AND bracket IS NOT NULL
    UNION ALL
    SELECT 'age_' || p.label || '_251231_' || CAST(t.t AS VARCHAR), p.uid
    FROM latest_predictions p JOIN (VALUES (65), (70), (75), (80), (85), (90)) t(t) ON round(p.score, 6) > t.t / 100.0
    WHERE p.period = DATE '2025-12-01' AND p.attribute = 'age'
    UNION ALL
    SELECT 'gender_251231_' || p.label || '_us_' || CAST(t.t AS VARCHAR), p.uid
    FROM latest_predictions p JOIN (VALUES (65), (70), (75), (80), (85), (90)) t(t) ON round(p.score, 6) > t.t / 100.0
    WHERE p.period = DATE '2025-12-01' AND p.attribute = 'gender'
      AND p.uid IN (SELECT uid FROM good WHERE period = DATE '2025-12-01' AND country = 'us')
    UNION ALL
    SELECT 'label_' || CAST(t.t AS VARCHAR) || '_' || w.bracket, w.uid
    FROM dec_winners w JOIN (VALUES (66), (68), (70), (72), (74), (76), (78), (80), (82)) t(t) ON round(w.score, 6) > t.t / 100.0
    UNION ALL
    SELECT 'profile_' || label || '_' || source, uid FROM dec_profile
),
dec_known AS (
    SELECT uid, true_gender, true_bracket FROM panel_truth WHERE true_gender IS NOT NULL AND true_bracket IS NOT NULL
),
dec_audit AS (
    SELECT m.filename, count(j.uid) AS cnt,
           count(*) FILTER (WHERE j.true_gender = 'f') AS nf, count(*) FILTER (WHERE j.true_gender = 'm') AS nm,
           count(*) FILTER (WHERE j.true_gender = 'f' AND j.true_bracket = '18') AS nf18,
           count(*) FILTER (WHERE j.true_gender = 'f' AND j.true_bracket = '25') AS nf25,
           count(*) FILTER (WHERE j.true_gender = 'f' AND j.true_bracket = '35') AS nf35,
           count(*) FILTER (WHERE j.true_gender = 'f' AND j.true_bracket = '45') AS nf45,
           count(*) FILTER (WHERE j.true_gender = 'f' AND j.true_bracket = '55') AS nf55,
           count(*) FILTER (WHERE j.true_gender = 'f' AND j.true_bracket = '65') AS nf65,
           count(*) FILTER (WHERE j.true_gender = 'm' AND j.true_bracket = '18') AS nm18,
           count(*) FILTER (WHERE j.true_gender = 'm' AND j.true_bracket = '25') AS nm25,
           count(*) FILTER (WHERE j.true_gender = 'm' AND j.true_bracket = '35') AS nm35,
           count(*) FILTER (WHERE j.true_gender = 'm' AND j.true_bracket = '45') AS nm45,
           count(*) FILTER (WHERE j.true_gender = 'm' AND j.true_bracket = '55') AS nm55,
           count(*) FILTER (WHERE j.true_gender = 'm' AND j.true_bracket = '65') AS nm65
    FROM dec_members m LEFT JOIN dec_known j ON j.uid = m.uid
    GROUP BY m.filename
),
