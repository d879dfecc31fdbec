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
fields AS (
  SELECT line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM (SELECT DISTINCT line FROM profile_lines)
),
profiles AS (
  SELECT TRY_CAST(f[1] AS BIGINT) AS user_id, f[2] AS first_name, f[3] AS last_name, f[4] AS street,
         f[5] AS city, f[6] AS state, f[7] AS zip, f[10] AS dob
  FROM fields
  WHERE len(f) = 10 AND regexp_full_match(f[1], '[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
),
rows AS (
  SELECT p.request_id, p.user_a, p.user_b, ea.friend_id
  FROM pair_requests p
  JOIN edges ea ON ea.user_id = p.user_a
  JOIN edges eb ON eb.user_id = p.user_b AND eb.friend_id = ea.friend_id
  WHERE p.user_a <> p.user_b AND ea.friend_id <> p.user_a AND ea.friend_id <> p.user_b
),
details AS (
  SELECT r.request_id, list(pr.first_name || ' ' || pr.last_name || ':' || pr.zip
                            ORDER BY r.friend_id, pr.first_name || ' ' || pr.last_name || ':' || pr.zip) AS details
  FROM rows r JOIN profiles pr ON pr.user_id = r.friend_id
  GROUP BY r.request_id
)
SELECT p.request_id, p.user_a, p.user_b, coalesce(d.details, []::VARCHAR[]) AS details
FROM pair_requests p LEFT JOIN details d USING (request_id)
