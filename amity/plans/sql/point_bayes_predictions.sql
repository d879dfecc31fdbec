WITH pts AS (
  SELECT DISTINCT id, CAST(label - 1 AS DOUBLE) AS label, features FROM labeled_points
  WHERE label IS NOT NULL AND features IS NOT NULL AND len(features) = 9
    AND len(list_filter(features, lambda x: x IS NULL)) = 0
),
sp AS (
  SELECT *, CASE WHEN substr(md5('11:' || CAST(id AS VARCHAR)), 1, 8) < '99999999' THEN 'train' ELSE 'test' END AS split
  FROM pts
),
ok AS (SELECT * FROM sp WHERE len(list_filter(features, lambda x: x < 0)) = 0),
long AS (SELECT id, label, split, generate_subscripts(features, 1) AS j, unnest(features) AS x FROM ok),
n AS (SELECT count(*) AS n FROM ok WHERE split = 'train'),
cls AS (SELECT label, count(*) AS nc FROM ok WHERE split = 'train' GROUP BY label),
tot AS (SELECT label, sum(x) AS t FROM long WHERE split = 'train' GROUP BY label),
s AS (SELECT label, j, sum(x) AS s FROM long WHERE split = 'train' GROUP BY label, j),
theta AS (
  SELECT c.label, f.j, ln((coalesce(s.s, 0) + 1.0) / (tot.t + 9.0)) AS lt
  FROM cls c JOIN tot USING (label) CROSS JOIN (SELECT DISTINCT j FROM long) f
  LEFT JOIN s ON s.label = c.label AND s.j = f.j
),
scores AS (
  SELECT t.id, t.label AS truth, c.label, ln(c.nc) - ln((SELECT n FROM n)) + sum(t.x * th.lt) AS score
  FROM long t CROSS JOIN cls c JOIN theta th ON th.label = c.label AND th.j = t.j
  WHERE t.split = 'test'
  GROUP BY t.id, t.label, c.label, c.nc
),
best AS (SELECT id, truth, label, row_number() OVER (PARTITION BY id ORDER BY score DESC, label) AS rn FROM scores)
SELECT id, truth AS label, label AS prediction FROM best WHERE rn = 1
