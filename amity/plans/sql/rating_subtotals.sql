WITH mg AS (
  SELECT DISTINCT mid, unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL
),
u AS (SELECT DISTINCT uid, gender, age FROM users),
r AS (
  SELECT ratings.mid, rating, gender, age FROM ratings LEFT JOIN u USING (uid) WHERE rating IS NOT NULL
),
g AS (SELECT genre, gender, age, rating FROM r LEFT JOIN mg USING (mid))
SELECT true AS by_genre, grouping(gender) = 0 AS by_gender, grouping(age) = 0 AS by_age, genre, gender, age,
       count(*) AS n_ratings, avg(rating) AS avg_rating
FROM g GROUP BY GROUPING SETS ((genre, gender, age), (genre, gender), (genre, age), (genre))
UNION ALL
SELECT false, grouping(gender) = 0, grouping(age) = 0, NULL, gender, age, count(*), avg(rating)
FROM r GROUP BY GROUPING SETS ((gender, age), (gender), (age), ())
