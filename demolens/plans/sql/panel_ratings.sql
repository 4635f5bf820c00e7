WITH j AS (
    SELECT v.bundle, v.bracket, p.true_bracket
    FROM dec_votes v JOIN panel_truth p ON p.uid = v.uid AND p.true_bracket IS NOT NULL
),
s AS (
    SELECT bundle, bracket, count(*) AS matched,
           count(*) FILTER (WHERE true_bracket = '18') / count(*) AS s18,
           count(*) FILTER (WHERE true_bracket = '25') / count(*) AS s25,
           count(*) FILTER (WHERE true_bracket = '35') / count(*) AS s35,
           count(*) FILTER (WHERE true_bracket = '45') / count(*) AS s45,
           count(*) FILTER (WHERE true_bracket = '55') / count(*) AS s55,
           count(*) FILTER (WHERE true_bracket = '65') / count(*) AS s65
    FROM j GROUP BY bundle, bracket
)
SELECT bundle, bracket, CAST(matched AS BIGINT) AS matched,
       CASE bracket WHEN '18' THEN s18 + 0.2 * s25 WHEN '25' THEN s25 + 0.2 * (s18 + s35)
            WHEN '35' THEN s35 + 0.2 * (s25 + s45) WHEN '45' THEN s45 + 0.2 * (s35 + s55)
            WHEN '55' THEN s55 + 0.2 * (s45 + s65) ELSE s65 + 0.2 * s55 END AS rating
FROM s
