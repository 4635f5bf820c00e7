SELECT m.filename, CAST(count(*) AS BIGINT) AS members, CAST(count(j.uid) AS BIGINT) AS matched,
       count(j.uid) / count(*) AS match_rate
FROM dec_members m LEFT JOIN dec_known j ON j.uid = m.uid
GROUP BY m.filename
