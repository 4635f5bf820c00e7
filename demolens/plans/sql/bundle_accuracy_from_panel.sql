WITH m AS (SELECT DISTINCT period, bundle, bracket, uid FROM good WHERE bracket IS NOT NULL),
j AS (SELECT m.*, p.true_bracket FROM m LEFT JOIN panel_truth p ON p.uid = m.uid AND p.true_bracket IS NOT NULL)
SELECT period, bundle, bracket, CAST(count(*) AS BIGINT) AS members, CAST(count(true_bracket) AS BIGINT) AS matched,
       CAST(count(*) FILTER (WHERE true_bracket = bracket) AS BIGINT) AS correct,
       count(*) FILTER (WHERE true_bracket = bracket) / nullif(count(true_bracket), 0) AS accuracy
FROM j GROUP BY period, bundle, bracket
