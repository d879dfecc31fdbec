WITH mg AS (
  SELECT DISTINCT mid, unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL
),
s AS (SELECT mid, count(rating) AS n, sum(rating) AS total FROM ratings WHERE rating IS NOT NULL GROUP BY mid)
SELECT mg.genre, count(*) AS n_movies, CAST(coalesce(sum(s.n), 0) AS BIGINT) AS n_ratings,
       CASE WHEN coalesce(sum(s.n), 0) > 0 THEN sum(s.total) / sum(s.n) END AS avg_rating
FROM mg LEFT JOIN s USING (mid)
GROUP BY mg.genre
