WITH entries AS (
  SELECT user_id, TRY_CAST(tok AS BIGINT) AS friend_id
  FROM (SELECT user_id, trim(unnest(string_split(friends, ','))) AS tok
        FROM friend_lists WHERE friends IS NOT NULL)
  WHERE regexp_full_match(tok, '[0-9]+')
),
edges AS (
  SELECT DISTINCT user_id, friend_id FROM entries
  WHERE friend_id IS NOT NULL AND friend_id <> user_id
),
ends AS (SELECT user_id AS u, friend_id AS v FROM edges UNION SELECT friend_id, user_id FROM edges),
degrees AS (SELECT u, count(*) AS n FROM ends GROUP BY u),
closed AS (
  SELECT a.u, count(*) AS t FROM ends a JOIN ends b ON a.u = b.u AND a.v < b.v JOIN ends c ON c.u = a.v AND c.v = b.v
  GROUP BY a.u
)
SELECT u AS user_id, n AS n_connections, coalesce(t, 0) AS n_triangles,
       CASE WHEN n > 1 THEN coalesce(t, 0) / (n * (n - 1) / 2) END AS clustering
FROM degrees LEFT JOIN closed USING (u)
