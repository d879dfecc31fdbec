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
counts AS (
  SELECT a.friend_id AS u, b.friend_id AS c, count(*) AS n
  FROM edges a JOIN edges b ON a.user_id = b.user_id AND a.friend_id <> b.friend_id
  GROUP BY a.friend_id, b.friend_id
),
flag AS (
  SELECT u, c, n, EXISTS (SELECT 1 FROM edges e WHERE e.user_id = counts.u AND e.friend_id = counts.c) AS is_friend
  FROM counts
),
per_user AS (
  SELECT u AS user_id, count(*) AS n_co_listed, count(*) FILTER (WHERE NOT is_friend) AS n_candidates,
         max(n) FILTER (WHERE NOT is_friend) AS max_mutual
  FROM flag GROUP BY u
),
deg AS (SELECT user_id, count(*) AS n_friends FROM edges GROUP BY user_id)
SELECT coalesce(d.user_id, p.user_id) AS user_id, coalesce(d.n_friends, 0) AS n_friends,
       coalesce(p.n_co_listed, 0) AS n_co_listed, coalesce(p.n_candidates, 0) AS n_candidates, p.max_mutual
FROM deg d FULL OUTER JOIN per_user p ON d.user_id = p.user_id
