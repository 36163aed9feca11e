-- Movies sharing a genre with the :genres list (Spark SQL, named parameter).
SELECT _id, title, year, genres
FROM {movies}
WHERE coalesce(arrays_overlap(genres, :genres), false)
