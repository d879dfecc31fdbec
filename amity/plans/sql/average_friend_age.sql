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
ages AS (
  SELECT user_id, dob,
         CASE WHEN regexp_full_match(trim(dob), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN
           CAST(2016 - year(d) - CASE WHEN 3 < month(d) OR (3 = month(d) AND 1 < day(d)) THEN 1 ELSE 0 END AS INTEGER)
         END AS age
  FROM (SELECT user_id, dob, TRY_STRPTIME(trim(dob), '%m/%d/%Y') AS d FROM profiles)
),
known AS (
  SELECT user_id, min(age) AS age FROM ages WHERE age IS NOT NULL
  GROUP BY user_id HAVING min(age) = max(age)
),
rows AS (
  SELECT e.user_id, 'out' AS direction, k.age FROM edges e JOIN known k ON k.user_id = e.friend_id
  UNION ALL
  SELECT e.friend_id, 'in', k.age FROM edges e JOIN known k ON k.user_id = e.user_id
)
SELECT user_id, direction, CAST(trunc(sum(age) / count(age)) AS INTEGER) AS avg_friend_age,
       count(age) AS n_known
FROM rows GROUP BY user_id, direction
