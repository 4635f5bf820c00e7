WITH r AS (SELECT period, bundle, bracket, rating FROM app_ratings),
s AS (
    SELECT *, lag(period) OVER w AS previous_period, lag(rating) OVER w AS previous_rating
    FROM r WINDOW w AS (PARTITION BY bundle, bracket ORDER BY period)
)
SELECT period, bundle, bracket, previous_rating, rating, rating - previous_rating AS change
FROM s WHERE previous_period = CAST(period - INTERVAL 1 MONTH AS DATE)
