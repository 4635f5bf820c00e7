WITH h AS (
    SELECT source, n,
           CASE WHEN bracket IN ('18', '25') THEN p18 + p25 ELSE p35 + p45 + p55 + p65 END AS hit
    FROM dec_matrix
)
SELECT source,
       sum(n * hit) FILTER (WHERE hit IS NOT NULL) / nullif(sum(n) FILTER (WHERE hit IS NOT NULL), 0) AS accuracy,
       CAST(sum(n) AS BIGINT) AS coverage
FROM h GROUP BY source
