SELECT uid, bundle, age, bracket, country, seen_at,
       min(loaded_at) AS loaded_at,
       arg_min(batch_id, (loaded_at, batch_id)) AS batch_id,
       period
FROM good
GROUP BY uid, bundle, age, bracket, country, seen_at, period
