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
r AS (SELECT mid, cluster_id, features, row_number() OVER (PARTITION BY mid ORDER BY distance, cluster_id) AS rn FROM d),
a AS (SELECT cluster_id, features FROM r WHERE rn = 1),
e AS (SELECT cluster_id, generate_subscripts(features, 1) AS j, unnest(features) AS x FROM a),
m AS (SELECT cluster_id, j, avg(x) AS x FROM e GROUP BY cluster_id, j),
cm AS (SELECT cluster_id, list(x ORDER BY j) AS centroid FROM m GROUP BY cluster_id),
n AS (SELECT cluster_id, count(*) AS n FROM a GROUP BY cluster_id)
SELECT s.cluster_id, CAST(coalesce(n.n, 0) AS BIGINT) AS n, coalesce(cm.centroid, s.features) AS centroid
FROM start_centroids s LEFT JOIN n USING (cluster_id) LEFT JOIN cm USING (cluster_id)
