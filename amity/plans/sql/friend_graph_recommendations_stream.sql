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
candidates AS (
  SELECT * FROM counts
  WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.user_id = counts.u AND e.friend_id = counts.c)
),
ranked AS (
  SELECT u, c, row_number() OVER (PARTITION BY u ORDER BY n DESC, CAST(c AS VARCHAR)) AS rn FROM candidates
),
recs AS (SELECT u, list(c ORDER BY rn) AS recs FROM ranked WHERE rn <= 10 GROUP BY u),
owners AS (SELECT DISTINCT user_id FROM edges)
SELECT coalesce(o.user_id, r.u) AS user_id, coalesce(r.recs, []::BIGINT[]) AS recommendations
FROM owners o FULL OUTER JOIN recs r ON o.user_id = r.u
