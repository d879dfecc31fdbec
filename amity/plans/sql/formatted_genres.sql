WITH g AS (
  SELECT mid, title, genres,
         list_transform(string_split(genres, '|'), lambda x, i: CAST(i AS VARCHAR) || ') ' || x) AS items
  FROM movies
)
SELECT mid, title,
       CASE WHEN genres IS NULL THEN NULL
            WHEN len(items) = 1 THEN ' ' || items[1]
            ELSE ' ' || array_to_string(items[1:len(items) - 1], ', ') || ' & ' || items[len(items)]
       END AS formatted
FROM g
