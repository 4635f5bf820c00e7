WITH months AS (
    SELECT * FROM (VALUES (DATE '2025-11-01', DATE '2025-12-01'), (DATE '2025-12-01', DATE '2025-11-01')) t(month, other)
),
files AS (
    SELECT * FROM (VALUES (DATE '2025-11-01', 'acc_check_251130.tsv'), (DATE '2025-12-01', 'acc_check_251231.tsv')) t(month, file_name)
),
votes AS (
    SELECT DISTINCT m.month, m.other, g.uid, g.bundle, g.bracket
    FROM good g JOIN months m ON g.period = m.month WHERE g.bracket IS NOT NULL
),
rated AS (
    SELECT f.month, r.bundle, r.bracket, r.rating
    FROM app_ratings r JOIN files f USING (file_name) WHERE r.rating IS NOT NULL
),
outcomes AS (
    SELECT uid, month, judged, bracket, score FROM (
        SELECT v.uid, v.month, r.month AS judged, v.bracket,
               round(sum(CAST(r.rating AS DECIMAL(30, 18))), 6)::DOUBLE AS score,
               row_number() OVER (PARTITION BY v.uid, v.month, r.month
                                  ORDER BY round(sum(CAST(r.rating AS DECIMAL(30, 18))), 6) DESC, v.bracket) AS rn
        FROM votes v JOIN rated r ON r.bundle = v.bundle AND r.bracket = v.bracket
        GROUP BY v.uid, v.month, r.month, v.bracket)
    WHERE rn = 1
),
labelled AS (SELECT uid, month, bracket FROM outcomes WHERE month = judged AND score > 0.66),
pairs AS (
    SELECT uid, o.bracket AS old_bracket, n.bracket AS new_bracket,
           CASE WHEN o.bracket IS NULL THEN DATE '2025-11-01' WHEN n.bracket IS NULL THEN DATE '2025-12-01' END AS missing
    FROM (SELECT * FROM labelled WHERE month = DATE '2025-11-01') o
    FULL JOIN (SELECT * FROM labelled WHERE month = DATE '2025-12-01') n USING (uid)
)
SELECT CASE WHEN missing IS NULL THEN 'kept' WHEN new_bracket IS NULL THEN 'lost' ELSE 'gained' END AS change,
       coalesce(old_bracket, new_bracket) AS bracket,
       CASE WHEN missing IS NULL THEN NULL
            WHEN (uid, missing) NOT IN (SELECT (uid, month) FROM votes) THEN 'no_declaration'
            WHEN (uid, missing) NOT IN (SELECT (uid, month) FROM outcomes WHERE month = judged) THEN 'unrated'
            WHEN (uid, missing) IN (SELECT (uid, month) FROM outcomes WHERE month <> judged AND score > 0.66) THEN 'ratings'
            ELSE 'declarations' END AS cause,
       count(*) AS users
FROM pairs GROUP BY ALL
