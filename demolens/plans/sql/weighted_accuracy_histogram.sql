WITH cov AS (
    SELECT bundle, bracket, count(DISTINCT uid) AS coverage
    FROM good WHERE bracket IS NOT NULL AND period = DATE '2025-12-01'
    GROUP BY bundle, bracket
),
pairs AS (
    SELECT s.bracket, s.accuracy, s.cnt
    FROM app_segments s JOIN cov c ON s.bundle = c.bundle AND s.bracket = c.bracket
    WHERE s.file_name = 'acc_check_251231.tsv' AND s.accuracy IS NOT NULL
),
rng AS (
    SELECT bracket,
           CASE WHEN min(accuracy) = max(accuracy) THEN min(accuracy) - 0.5 ELSE min(accuracy) END AS lo,
           CASE WHEN min(accuracy) = max(accuracy) THEN max(accuracy) + 0.5 ELSE max(accuracy) END AS hi
    FROM pairs GROUP BY bracket
),
binned AS (
    SELECT p.bracket, least(CAST(floor((p.accuracy - r.lo) / (r.hi - r.lo) * 10) AS INT) + 1, 10) AS bin, p.cnt
    FROM pairs p JOIN rng r USING (bracket)
),
grid AS (SELECT r.*, b.bin FROM rng r CROSS JOIN range(1, 11) b(bin))
SELECT g.bracket, CAST(g.bin AS INT) AS bin, g.lo + (g.bin - 1) * ((g.hi - g.lo) / 10) AS lower,
       g.lo + g.bin * ((g.hi - g.lo) / 10) AS upper, CAST(coalesce(sum(x.cnt), 0) AS BIGINT) AS weight
FROM grid g LEFT JOIN binned x ON x.bracket = g.bracket AND x.bin = g.bin
GROUP BY g.bracket, g.bin, g.lo, g.hi
