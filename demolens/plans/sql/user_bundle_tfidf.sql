WITH tf AS (
    SELECT uid, bundle, count(DISTINCT seen_at) AS tf FROM good WHERE period = DATE '2025-12-01' GROUP BY uid, bundle
),
df AS (SELECT bundle, count(*) AS df FROM tf GROUP BY bundle),
u AS (SELECT count(DISTINCT uid) AS n FROM tf),
w AS (SELECT tf.uid, tf.bundle, tf.tf, tf.tf * ln(u.n / df.df) AS w FROM tf JOIN df USING (bundle) CROSS JOIN u),
nrm AS (SELECT *, sqrt(sum(w * w) OVER (PARTITION BY uid)) AS norm FROM w)
SELECT uid, bundle, CAST(tf AS BIGINT) AS tf, CASE WHEN norm > 0 THEN w / norm ELSE 0.0 END AS weight FROM nrm
