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
SELECT user_id, friend_id, count(*) AS n FROM entries WHERE friend_id IS NOT NULL
GROUP BY user_id, friend_id HAVING count(*) >= 2
