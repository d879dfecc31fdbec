WITH r AS (SELECT uid, mid, CAST(rating AS DOUBLE) AS rating FROM ratings WHERE rating IS NOT NULL),
y0 AS (SELECT DISTINCT mid AS id, 0.5 AS v FROM r),
x1 AS (SELECT r.uid AS id, sum(r.rating * y.v) / (5 * sum(y.v * y.v) + 1.0) AS v FROM r JOIN y0 y ON y.id = r.mid GROUP BY r.uid),
y1 AS (SELECT r.mid AS id, sum(r.rating * x.v) / (5 * sum(x.v * x.v) + 1.0) AS v FROM r JOIN x1 x ON x.id = r.uid GROUP BY r.mid),
x2 AS (SELECT r.uid AS id, sum(r.rating * y.v) / (5 * sum(y.v * y.v) + 1.0) AS v FROM r JOIN y1 y ON y.id = r.mid GROUP BY r.uid),
y2 AS (SELECT r.mid AS id, sum(r.rating * x.v) / (5 * sum(x.v * x.v) + 1.0) AS v FROM r JOIN x2 x ON x.id = r.uid GROUP BY r.mid),
x3 AS (SELECT r.uid AS id, sum(r.rating * y.v) / (5 * sum(y.v * y.v) + 1.0) AS v FROM r JOIN y2 y ON y.id = r.mid GROUP BY r.uid),
y3 AS (SELECT r.mid AS id, sum(r.rating * x.v) / (5 * sum(x.v * x.v) + 1.0) AS v FROM r JOIN x3 x ON x.id = r.uid GROUP BY r.mid),
x4 AS (SELECT r.uid AS id, sum(r.rating * y.v) / (5 * sum(y.v * y.v) + 1.0) AS v FROM r JOIN y3 y ON y.id = r.mid GROUP BY r.uid),
y4 AS (SELECT r.mid AS id, sum(r.rating * x.v) / (5 * sum(x.v * x.v) + 1.0) AS v FROM r JOIN x4 x ON x.id = r.uid GROUP BY r.mid),
x5 AS (SELECT r.uid AS id, sum(r.rating * y.v) / (5 * sum(y.v * y.v) + 1.0) AS v FROM r JOIN y4 y ON y.id = r.mid GROUP BY r.uid),
y5 AS (SELECT r.mid AS id, sum(r.rating * x.v) / (5 * sum(x.v * x.v) + 1.0) AS v FROM r JOIN x5 x ON x.id = r.uid GROUP BY r.mid),
x6 AS (SELECT r.uid AS id, sum(r.rating * y.v) / (5 * sum(y.v * y.v) + 1.0) AS v FROM r JOIN y5 y ON y.id = r.mid GROUP BY r.uid),
y6 AS (SELECT r.mid AS id, sum(r.rating * x.v) / (5 * sum(x.v * x.v) + 1.0) AS v FROM r JOIN x6 x ON x.id = r.uid GROUP BY r.mid),
x7 AS (SELECT r.uid AS id, sum(r.rating * y.v) / (5 * sum(y.v * y.v) + 1.0) AS v FROM r JOIN y6 y ON y.id = r.mid GROUP BY r.uid),
y7 AS (SELECT r.mid AS id, sum(r.rating * x.v) / (5 * sum(x.v * x.v) + 1.0) AS v FROM r JOIN x7 x ON x.id = r.uid GROUP BY r.mid),
x8 AS (SELECT r.uid AS id, sum(r.rating * y.v) / (5 * sum(y.v * y.v) + 1.0) AS v FROM r JOIN y7 y ON y.id = r.mid GROUP BY r.uid),
y8 AS (SELECT r.mid AS id, sum(r.rating * x.v) / (5 * sum(x.v * x.v) + 1.0) AS v FROM r JOIN x8 x ON x.id = r.uid GROUP BY r.mid),
x9 AS (SELECT r.uid AS id, sum(r.rating * y.v) / (5 * sum(y.v * y.v) + 1.0) AS v FROM r JOIN y8 y ON y.id = r.mid GROUP BY r.uid),
y9 AS (SELECT r.mid AS id, sum(r.rating * x.v) / (5 * sum(x.v * x.v) + 1.0) AS v FROM r JOIN x9 x ON x.id = r.uid GROUP BY r.mid),
x10 AS (SELECT r.uid AS id, sum(r.rating * y.v) / (5 * sum(y.v * y.v) + 1.0) AS v FROM r JOIN y9 y ON y.id = r.mid GROUP BY r.uid),
y10 AS (SELECT r.mid AS id, sum(r.rating * x.v) / (5 * sum(x.v * x.v) + 1.0) AS v FROM r JOIN x10 x ON x.id = r.uid GROUP BY r.mid),
f AS (
  SELECT 'user' AS side, id, v FROM x10 UNION ALL SELECT 'item', id, v FROM y10
)
SELECT side, id, [v, v, v, v, v] AS factors FROM f
