SELECT uid, mid, rating, time, count(*) OVER earlier AS n_before, avg(rating) OVER earlier AS mean_before
FROM ratings WHERE rating IS NOT NULL AND time IS NOT NULL
WINDOW earlier AS (PARTITION BY mid ORDER BY time RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
