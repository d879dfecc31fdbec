WITH r AS (SELECT DISTINCT uid, mid, rating, time FROM ratings WHERE time IS NOT NULL),
days AS (SELECT mid, CAST(floor(time / 86400) AS INTEGER) AS d, count(*) AS n FROM r GROUP BY ALL),
judged AS (
  SELECT *, coalesce(sum(n) OVER (PARTITION BY mid ORDER BY d RANGE BETWEEN 28 PRECEDING AND 1 PRECEDING), 0) AS earlier
  FROM days
)
SELECT mid, DATE '1970-01-01' + d AS day, n AS n_ratings, earlier / 28 AS usual
FROM judged WHERE n >= 5 AND n * 28 >= 3 * earlier
