SELECT uid, bracket, age, bundle, seen_at FROM (
    SELECT *, row_number() OVER (PARTITION BY uid ORDER BY seen_at DESC, loaded_at DESC, age DESC, bracket DESC, bundle DESC) AS rn
    FROM good WHERE bracket IS NOT NULL AND seen_at < TIMESTAMPTZ '2026-01-01 00:00:00+00')
WHERE rn = 1
