WITH per_user AS (
  SELECT mid, uid, count(*) AS n, count(DISTINCT rating) AS ratings,
         min(time) AS first_time, max(time) AS last_time
  FROM ratings GROUP BY mid, uid
)
SELECT mid, sum(n) AS n_rows, count(*) AS n_users, min(first_time) AS first_time, max(last_time) AS last_time,
       count(*) FILTER (WHERE ratings > 1) AS n_rerating_users
FROM per_user GROUP BY mid
