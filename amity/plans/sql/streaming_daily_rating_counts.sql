SELECT DATE '1970-01-01' + CAST(floor(time / 86400) AS INTEGER) AS day, count(*) AS n_rows, count(rating) AS n_rated,
       avg(rating) AS avg_rating
FROM ratings WHERE time IS NOT NULL GROUP BY 1
