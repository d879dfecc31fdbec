SELECT mid, title, genres, CASE WHEN genres IS NOT NULL THEN string_split(genres, '|') END AS genre_list FROM movies
