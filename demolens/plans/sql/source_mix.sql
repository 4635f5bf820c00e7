WITH n AS (
    SELECT class AS bracket,
           sum(coverage) FILTER (WHERE source = 'cs') AS cs,
           sum(coverage) FILTER (WHERE source = 'pred') AS pred
    FROM dec_counts WHERE attribute = 'age' GROUP BY class
),
t AS (SELECT sum(cs + pred) AS total FROM n)
SELECT bracket, CAST(cs AS BIGINT) AS cs, CAST(pred AS BIGINT) AS pred,
       cs / nullif(total, 0) AS cs_share, pred / nullif(total, 0) AS pred_share,
       cs / nullif(cs + pred, 0) AS ratio, (cs + pred) / nullif(total, 0) AS bratio
FROM n CROSS JOIN t
