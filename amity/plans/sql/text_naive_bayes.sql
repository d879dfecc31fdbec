WITH docs AS (
  SELECT DISTINCT doc_id, text, label FROM labeled_texts WHERE text IS NOT NULL AND label IN (0.0, 1.0)
),
sp AS (
  SELECT *, CASE WHEN substr(md5('11:' || CAST(doc_id AS VARCHAR)), 1, 8) < 'b3333333' THEN 'train' ELSE 'test' END AS split
  FROM docs
),
terms AS (
  SELECT DISTINCT doc_id, label, split, t AS term
  FROM (SELECT doc_id, label, split, unnest(regexp_split_to_array(text, '[ \t\n\r\f\v]+')) AS t FROM sp)
  WHERE t <> ''
),
vocab AS (SELECT DISTINCT term FROM terms WHERE split = 'train'),
v AS (SELECT count(*) AS v FROM vocab),
n AS (SELECT count(*) AS n FROM sp WHERE split = 'train'),
cls AS (SELECT label, count(*) AS nc FROM sp WHERE split = 'train' GROUP BY label),
tot AS (SELECT label, count(*) AS t FROM terms WHERE split = 'train' GROUP BY label),
cnt AS (SELECT term, label, count(*) AS s FROM terms WHERE split = 'train' GROUP BY term, label),
test_docs AS (SELECT doc_id, label FROM sp WHERE split = 'test'),
known AS (SELECT doc_id, term FROM terms WHERE split = 'test' AND term IN (SELECT term FROM vocab)),
scores AS (
  SELECT d.doc_id, d.label AS truth, c.label,
         ln(c.nc) - ln((SELECT n FROM n))
         + coalesce(sum(ln((coalesce(cnt.s, 0) + 1.0) / (coalesce(tot.t, 0) + (SELECT v FROM v)))), 0) AS score
  FROM test_docs d CROSS JOIN cls c
  LEFT JOIN tot ON tot.label = c.label
  LEFT JOIN known k ON k.doc_id = d.doc_id
  LEFT JOIN cnt ON cnt.term = k.term AND cnt.label = c.label
  GROUP BY d.doc_id, d.label, c.label, c.nc
),
best AS (SELECT doc_id, truth, label, row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, label) AS rn FROM scores)
SELECT doc_id, truth AS label, label AS prediction FROM best WHERE rn = 1
