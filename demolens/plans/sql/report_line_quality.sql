WITH p AS (
    SELECT file_name, line, string_split(line, chr(9)) AS f, len(string_split(line, chr(9))) AS n FROM validator_lines
),
c AS (
    SELECT *, trim(line) = '' AS blank,
           n = 17 AND f[2] = 'filename' AS header
    FROM p
),
g AS (
    SELECT *, n = 17 AND f[2] NOT IN ('filename', '') AS good FROM c
)
SELECT file_name,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE blank) AS BIGINT) AS blank,
       CAST(count(*) FILTER (WHERE header) AS BIGINT) AS header,
       CAST(count(*) FILTER (WHERE NOT blank AND NOT header AND NOT good) AS BIGINT) AS malformed,
       CAST(count(*) FILTER (WHERE good) AS BIGINT) AS good,
       CAST(count(*) FILTER (WHERE good AND NOT (regexp_full_match(f[3], '\s*[0-9]+\s*') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL)) AS BIGINT) AS bad_cnt,
       CAST(count(*) FILTER (WHERE good AND NOT list_bool_and(list_transform(f[4:17], lambda x: coalesce(isfinite(TRY_CAST(x AS DOUBLE)), false)))) AS BIGINT) AS bad_shares,
       CAST(count(DISTINCT CASE WHEN good THEN f[2] END) AS BIGINT) AS segments,
       CAST(count(*) FILTER (WHERE good) - count(DISTINCT CASE WHEN good THEN f[2] END) AS BIGINT) AS repeated
FROM g GROUP BY file_name
