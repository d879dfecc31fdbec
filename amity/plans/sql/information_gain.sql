WITH u AS (SELECT DISTINCT * FROM users WHERE gender IS NOT NULL),
total AS (SELECT count(*) AS n FROM u),
parent AS (
  SELECT sum(-(k / n) * log2(k / n)) AS h
  FROM (SELECT gender, count(*) AS k FROM u GROUP BY gender), total
),
long AS (
  SELECT 'occupation' AS feature, CAST(occupation AS VARCHAR) AS branch, gender FROM u
  UNION ALL SELECT 'age', CAST(age AS VARCHAR), gender FROM u
),
cells AS (SELECT feature, branch, gender, count(*) AS k FROM long GROUP BY ALL),
br AS (
  SELECT feature, branch, sum(k) AS nb FROM cells GROUP BY feature, branch
),
bh AS (
  SELECT c.feature, c.branch, b.nb, sum(-(c.k / b.nb) * log2(c.k / b.nb)) AS h
  FROM cells c JOIN br b ON c.feature = b.feature AND c.branch IS NOT DISTINCT FROM b.branch
  GROUP BY c.feature, c.branch, b.nb
)
SELECT feature, (SELECT h FROM parent) AS parent_entropy,
       (SELECT h FROM parent) - sum(nb * h) / (SELECT n FROM total) AS gain
FROM bh GROUP BY feature
