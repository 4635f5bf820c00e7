WITH g AS (SELECT g.period, g.uid, g.bundle, b.pos FROM good g JOIN brackets b ON b.bracket = g.bracket)
SELECT period, uid, CAST(count(DISTINCT pos) AS INT) AS brackets, CAST(count(DISTINCT bundle) AS BIGINT) AS bundles,
       (SELECT bracket FROM brackets WHERE pos = min(g.pos)) AS youngest,
       (SELECT bracket FROM brackets WHERE pos = max(g.pos)) AS oldest,
       CAST(max(pos) - min(pos) AS INT) AS spread
FROM g GROUP BY period, uid HAVING count(DISTINCT pos) >= 2
