WITH q AS (
  SELECT r.mid, avg(r.rating) AS avg_rating, count(r.rating) AS n_ratings
  FROM ratings r JOIN movies m ON m.mid = r.mid
  WHERE contains(m.genres, 'Action') AND contains(m.genres, 'War') AND r.rating IS NOT NULL
  GROUP BY r.mid
),
worst AS (SELECT * FROM q WHERE avg_rating = (SELECT min(avg_rating) FROM q))
SELECT mid, avg_rating, n_ratings FROM worst
