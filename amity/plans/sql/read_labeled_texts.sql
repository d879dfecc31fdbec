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
)
SELECT doc_id, text, label FROM docs
