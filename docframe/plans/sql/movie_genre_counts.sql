-- Genres unwound with null and empty arrays kept as a null genre; movies and mentions per genre.
WITH u AS (
  SELECT _id, unnest(CASE WHEN genres IS NULL OR len(genres) = 0 THEN [NULL::VARCHAR] ELSE genres END) AS genre
  FROM movies)
SELECT genre, count(DISTINCT _id) AS movies, count(*) AS mentions FROM u GROUP BY genre
