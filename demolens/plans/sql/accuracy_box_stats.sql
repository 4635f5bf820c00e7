WITH a AS (
    SELECT bracket, accuracy FROM app_segments
    WHERE file_name = 'acc_check_251231.tsv' AND accuracy IS NOT NULL
),
q AS (
    SELECT bracket, count(*) AS n, quantile_cont(accuracy, 0.25) AS q1, quantile_cont(accuracy, 0.5) AS median,
           quantile_cont(accuracy, 0.75) AS q3
    FROM a GROUP BY bracket
)
SELECT q.bracket, CAST(q.n AS BIGINT) AS n, q.q1, q.median, q.q3,
       min(a.accuracy) FILTER (WHERE a.accuracy >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(a.accuracy) FILTER (WHERE a.accuracy <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       CAST(count(*) FILTER (WHERE a.accuracy < q.q1 - 1.5 * (q.q3 - q.q1) OR a.accuracy > q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT) AS outliers
FROM q JOIN a USING (bracket)
GROUP BY q.bracket, q.n, q.q1, q.median, q.q3
