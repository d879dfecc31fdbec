WITH u AS (SELECT DISTINCT * FROM users WHERE gender IS NOT NULL),
c AS (SELECT occupation, gender, count(*) AS k FROM u GROUP BY occupation, gender),
t AS (SELECT occupation, sum(k) AS n FROM c GROUP BY occupation)
SELECT t.occupation, CAST(t.n AS BIGINT) AS n, sum(-(c.k / t.n) * log2(c.k / t.n)) AS entropy
FROM c JOIN t ON c.occupation IS NOT DISTINCT FROM t.occupation
GROUP BY t.occupation, t.n
