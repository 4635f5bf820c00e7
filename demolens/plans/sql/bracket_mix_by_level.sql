WITH cov AS (
    SELECT bundle, bracket, count(DISTINCT uid) AS coverage
    FROM good WHERE bracket IS NOT NULL AND period = DATE '2025-12-01'
    GROUP BY bundle, bracket
),
pairs AS (
    SELECT s.bracket, s.accuracy, c.coverage
    FROM app_segments s JOIN cov c ON s.bundle = c.bundle AND s.bracket = c.bracket
    WHERE s.file_name = 'acc_check_251231.tsv'
),
levels AS (SELECT * FROM (VALUES (70), (75), (80), (85), (90), (95)) t(level_pct)),
curve AS (
    SELECT l.level_pct, b.bracket,
           CAST(coalesce(sum(CASE WHEN round(p.accuracy, 6) > l.level_pct / 100.0 THEN p.coverage END), 0) AS BIGINT) AS coverage
    FROM brackets b CROSS JOIN levels l LEFT JOIN pairs p ON p.bracket = b.bracket
    GROUP BY b.bracket, l.level_pct
)
SELECT level_pct, bracket, coverage, coverage / nullif(sum(coverage) OVER (PARTITION BY level_pct), 0) AS share FROM curve
