WITH mb AS (
  SELECT mid, list({'mid': mid, 'title': title, 'genres': genres} ORDER BY mid NULLS FIRST, title NULLS FIRST, genres NULLS FIRST) AS movies
  FROM movies GROUP BY mid
),
rb AS (
  SELECT mid, list({'uid': uid, 'mid': mid, 'rating': rating, 'time': time}
                   ORDER BY uid NULLS FIRST, mid NULLS FIRST, rating NULLS FIRST, time NULLS FIRST) AS ratings
  FROM ratings GROUP BY mid
),
cg AS (
  SELECT coalesce(mb.mid, rb.mid) AS mid,
         coalesce(mb.movies, []) AS movies, coalesce(rb.ratings, []) AS ratings
  FROM mb FULL OUTER JOIN rb ON mb.mid = rb.mid
)
SELECT mid, movies, ratings FROM cg ORDER BY mid LIMIT 5
