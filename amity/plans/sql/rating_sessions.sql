WITH r AS (SELECT DISTINCT uid, mid, rating, time FROM ratings WHERE time IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN time - lag(time) OVER (PARTITION BY uid ORDER BY time) <= 3600 THEN 0 ELSE 1 END AS opens FROM r
),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY uid ORDER BY time) AS session FROM marked)
SELECT uid, min(time) AS started_at, max(time) AS ended_at, count(*) AS n_ratings, count(DISTINCT mid) AS n_movies
FROM numbered GROUP BY uid, session
