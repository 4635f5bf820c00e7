WITH per AS (
    SELECT s.source,
           CAST(count(*) FILTER (WHERE p.label = 'f') AS BIGINT) AS female,
           CAST(count(*) FILTER (WHERE p.label = 'm') AS BIGINT) AS male
    FROM (VALUES ('cs'), ('pred')) s(source)
    LEFT JOIN dec_profile p ON p.source = s.source AND p.attribute = 'gender'
    GROUP BY s.source
),
allrows AS (
    SELECT source, female, male FROM per
    UNION ALL
    SELECT NULL, CAST(sum(female) AS BIGINT), CAST(sum(male) AS BIGINT) FROM per
)
SELECT source, female, male, CASE WHEN male = 0 THEN NULL ELSE female / male END AS female_to_male FROM allrows
