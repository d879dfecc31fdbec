WITH entries AS (
  SELECT user_id, TRY_CAST(tok AS BIGINT) AS friend_id
  FROM (SELECT user_id, trim(unnest(string_split(friends, ','))) AS tok
        FROM friend_lists WHERE friends IS NOT NULL)
  WHERE regexp_full_match(tok, '[0-9]+')
),
edges AS (
  SELECT DISTINCT user_id, friend_id FROM entries
  WHERE friend_id IS NOT NULL AND friend_id <> user_id
)
SELECT a.friend_id AS user_id, b.friend_id AS candidate_id, count(*) AS n_mutual
FROM edges a JOIN edges b ON a.user_id = b.user_id AND a.friend_id <> b.friend_id
GROUP BY a.friend_id, b.friend_id
