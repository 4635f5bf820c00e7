SELECT c.uid, c.bracket AS cs_bracket, c.score AS cs_score, k.label AS pred_bracket, k.score AS pred_score,
       CAST(abs(b1.pos - b2.pos) AS INT) AS gap
FROM dec_cs c JOIN dec_kept k ON k.uid = c.uid AND k.attribute = 'age'
JOIN brackets b1 ON b1.bracket = c.bracket JOIN brackets b2 ON b2.bracket = k.label
WHERE c.bracket <> k.label
