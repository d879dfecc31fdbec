WITH r AS (
  SELECT uid, mid, rating, time,
         row_number() OVER (PARTITION BY uid, mid ORDER BY time DESC, rating DESC) AS rn
  FROM ratings WHERE rating IS NOT NULL AND time IS NOT NULL
)
SELECT uid, mid, rating, time FROM r WHERE rn = 1
