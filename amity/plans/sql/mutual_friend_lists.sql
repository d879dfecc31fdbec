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
rows AS (
  SELECT p.request_id, p.user_a, p.user_b, ea.friend_id
  FROM pair_requests p
  JOIN edges ea ON ea.user_id = p.user_a
  JOIN edges eb ON eb.user_id = p.user_b AND eb.friend_id = ea.friend_id
  WHERE p.user_a <> p.user_b AND ea.friend_id <> p.user_a AND ea.friend_id <> p.user_b
),
lists AS (SELECT request_id, list_sort(list(friend_id)) AS mutual FROM rows GROUP BY request_id)
SELECT p.request_id, p.user_a, p.user_b, coalesce(l.mutual, []::BIGINT[]) AS mutual
FROM pair_requests p LEFT JOIN lists l USING (request_id)
