SELECT period, bundle, bracket, CAST(count(DISTINCT uid) AS BIGINT) AS coverage
FROM good WHERE bracket IS NOT NULL
GROUP BY period, bundle, bracket
