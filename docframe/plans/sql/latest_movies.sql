-- The ten most recent movies, null years last, ties by _id.
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY year DESC NULLS LAST, _id) AS INTEGER) AS rank, _id, title, year
  FROM movies) WHERE rank <= 10
