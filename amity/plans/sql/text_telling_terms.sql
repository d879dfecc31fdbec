WITH docs AS (
  SELECT DISTINCT doc_id, text, label FROM labeled_texts WHERE text IS NOT NULL AND label IN (0.0, 1.0)
),
terms AS (
  SELECT DISTINCT doc_id, text, label, t AS term
  FROM (SELECT *, unnest(regexp_split_to_array(text, '[ \t\n\r\f\v]+')) AS t FROM docs)
  WHERE t <> ''
),
total AS (SELECT count(*) AS n, sum(label) AS p FROM docs),
parts AS (
  SELECT term, count(*) AS n_documents, CAST(sum(label) AS BIGINT) AS n_positive FROM terms GROUP BY term
),
shares AS (
  SELECT term, n_documents, n_positive, n, p / n AS all_p, n_documents / n AS w, n_positive / n_documents AS with_p,
         CASE WHEN n > n_documents THEN (p - n_positive) / (n - n_documents) ELSE 0 END AS without_p
  FROM parts, total
),
entropies AS (
  SELECT *, CASE WHEN all_p > 0 AND all_p < 1 THEN -all_p * log2(all_p) - (1 - all_p) * log2(1 - all_p) ELSE 0 END AS all_h,
         CASE WHEN with_p > 0 AND with_p < 1 THEN -with_p * log2(with_p) - (1 - with_p) * log2(1 - with_p) ELSE 0 END AS with_h,
         CASE WHEN without_p > 0 AND without_p < 1 THEN -without_p * log2(without_p) - (1 - without_p) * log2(1 - without_p) ELSE 0 END AS without_h
  FROM shares
),
gains AS (
  SELECT term, n_documents, n_positive, round(greatest(all_h - w * with_h - (1 - w) * without_h, 0), 9) AS gain
  FROM entropies
)
SELECT CAST(row_number() OVER (ORDER BY gain DESC, term) AS INTEGER) AS rank, term, n_documents, n_positive, gain
FROM gains ORDER BY gain DESC, term LIMIT 200
