WITH fields AS (
  SELECT line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM (SELECT DISTINCT line FROM profile_lines)
),
profiles AS (
  SELECT TRY_CAST(f[1] AS BIGINT) AS user_id, f[2] AS first_name, f[3] AS last_name, f[4] AS street,
         f[5] AS city, f[6] AS state, f[7] AS zip, f[10] AS dob
  FROM fields
  WHERE len(f) = 10 AND regexp_full_match(f[1], '[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
)
SELECT user_id, first_name || ' ' || last_name || ':' || zip AS name_zip,
       street || ', ' || city || ', ' || state AS address
FROM profiles
