SELECT uid, CAST(count(DISTINCT attribute) AS INT) AS scored_attributes
FROM model_scores
WHERE period = DATE '2025-12-01'
  AND uid NOT IN (SELECT uid FROM good WHERE period = DATE '2025-12-01' AND bracket IS NOT NULL)
GROUP BY uid
