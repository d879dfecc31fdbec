WITH pts AS (
  SELECT DISTINCT mid, features[1:100] AS features FROM item_vectors
  WHERE features IS NOT NULL AND len(features) >= 100
    AND len(list_filter(features[1:100], lambda x: x IS NULL)) = 0
),
d AS (
  SELECT p.mid, c.cluster_id, sqrt(list_sum(list_transform(list_zip(p.features, c.features), lambda z: (z[1] - z[2]) * (z[1] - z[2])))) AS distance,
         p.features
  FROM pts p, start_centroids c
),
r AS (SELECT mid, cluster_id, distance, row_number() OVER (PARTITION BY mid ORDER BY distance, cluster_id) AS rn FROM d)
SELECT mid, cluster_id, distance FROM r WHERE rn = 1
