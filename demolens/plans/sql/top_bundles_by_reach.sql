WITH cov AS (
    SELECT period, bundle, bracket, count(DISTINCT uid) AS coverage
    FROM good WHERE bracket IS NOT NULL GROUP BY period, bundle, bracket
)
SELECT period, bracket, CAST(rk AS INT) AS rank, bundle, CAST(coverage AS BIGINT) AS coverage FROM (
    SELECT *, row_number() OVER (PARTITION BY period, bracket ORDER BY coverage DESC, CAST(bundle AS BLOB) ASC) AS rk FROM cov)
WHERE rk <= 10
