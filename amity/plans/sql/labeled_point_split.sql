WITH pts AS (
  SELECT DISTINCT id, CAST(label - 1 AS DOUBLE) AS label, features FROM labeled_points
  WHERE label IS NOT NULL AND features IS NOT NULL AND len(features) = 9
    AND len(list_filter(features, lambda x: x IS NULL)) = 0
),
sp AS (
  SELECT *, CASE WHEN substr(md5('11:' || CAST(id AS VARCHAR)), 1, 8) < '99999999' THEN 'train' ELSE 'test' END AS split
  FROM pts
)
SELECT id, split FROM sp
