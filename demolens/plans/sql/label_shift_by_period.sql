WITH l AS (SELECT * FROM latest_scores WHERE label IS NOT NULL),
a AS (
    SELECT period, attribute, label, count(*) AS users,
           avg(CASE WHEN isnan(score) THEN NULL ELSE score END) AS mean_score, min(model) AS model
    FROM l GROUP BY period, attribute, label
)
SELECT period, attribute, label, CAST(users AS BIGINT) AS users,
       users / sum(users) OVER (PARTITION BY period, attribute) AS share, mean_score, model
FROM a
