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
s AS (
  SELECT user_a AS u FROM pair_requests WHERE user_a IS NOT NULL
  UNION SELECT user_b FROM pair_requests WHERE user_b IS NOT NULL
)
SELECT user_id, friend_id FROM edges
WHERE user_id IN (SELECT u FROM s) AND friend_id NOT IN (SELECT u FROM s)
