WITH declared AS (
    SELECT DISTINCT uid, bundle, bracket FROM good WHERE bracket IS NOT NULL AND period = DATE '2025-12-01'
),
ranked AS (
    SELECT s.bracket, s.bundle, round(s.accuracy, 6) AS accuracy,
           row_number() OVER (PARTITION BY s.bracket ORDER BY round(s.accuracy, 6) DESC, s.bundle) AS rank
    FROM app_segments s
    WHERE s.file_name = 'acc_check_251231.tsv' AND s.accuracy IS NOT NULL
      AND EXISTS (SELECT 1 FROM declared d WHERE d.bundle = s.bundle AND d.bracket = s.bracket)
),
firsts AS (
    SELECT d.uid, d.bracket, min(r.rank) AS rank
    FROM declared d JOIN ranked r ON r.bundle = d.bundle AND r.bracket = d.bracket
    GROUP BY d.uid, d.bracket
)
SELECT r.bracket, r.bundle, CAST(r.rank AS INT) AS rank, r.accuracy,
       (SELECT count(*) FROM declared d WHERE d.bundle = r.bundle AND d.bracket = r.bracket) AS coverage,
       (SELECT count(*) FROM firsts f WHERE f.bracket = r.bracket AND f.rank = r.rank) AS new_users,
       (SELECT count(*) FROM firsts f WHERE f.bracket = r.bracket AND f.rank <= r.rank) AS reach
FROM ranked r
