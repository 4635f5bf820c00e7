WITH w AS (SELECT *, p * nj / nullif(t, 0) AS weight FROM dec_long),
tc AS (SELECT true_bracket AS bracket, sum(weight) AS tc FROM w GROUP BY true_bracket),
per AS (
    SELECT bracket,
           max(n) FILTER (WHERE source = 'cs') AS n_cs, max(n) FILTER (WHERE source = 'pred') AS n_pred,
           max(p) FILTER (WHERE source = 'cs') AS acc_cs, max(p) FILTER (WHERE source = 'pred') AS acc_pred,
           max(weight) FILTER (WHERE source = 'cs') AS w_cs, max(weight) FILTER (WHERE source = 'pred') AS w_pred,
           max(t) AS t
    FROM w WHERE bracket = true_bracket GROUP BY bracket
),
rows AS (
    SELECT per.bracket,
           n_cs / nullif(n_cs + n_pred, 0) AS ratio,
           (n_cs + n_pred) / nullif(t, 0) AS bratio,
           acc_cs * (n_cs / nullif(n_cs + n_pred, 0)) + acc_pred * (1.0 - n_cs / nullif(n_cs + n_pred, 0)) AS blended_accuracy,
           tc.tc, (w_cs + w_pred) / nullif(tc.tc, 0) AS tpr
    FROM per JOIN tc USING (bracket)
)
SELECT *, sum(bratio * blended_accuracy) OVER () AS overall_accuracy, sum(tc * tpr) OVER () AS average_tpr FROM rows
