SELECT mid, count(rating) AS n_ratings, avg(rating) AS avg_rating FROM ratings
WHERE rating IS NOT NULL GROUP BY mid
