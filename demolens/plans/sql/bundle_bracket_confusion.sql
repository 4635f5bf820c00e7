WITH m AS (SELECT DISTINCT bundle, bracket, uid FROM good WHERE bracket IS NOT NULL)
SELECT m.bundle, m.bracket AS declared_bracket, p.true_bracket, CAST(count(*) AS BIGINT) AS users
FROM m JOIN panel_truth p ON p.uid = m.uid AND p.true_bracket IS NOT NULL
GROUP BY m.bundle, m.bracket, p.true_bracket
