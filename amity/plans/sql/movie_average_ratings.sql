SELECT mid, avg(rating) AS avg_rating, count(rating) AS n_ratings FROM ratings
WHERE rating IS NOT NULL GROUP BY mid
