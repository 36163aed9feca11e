-- Movies, movies with an embedding, and movies with a valid one.
SELECT count(*) AS total_documents, count(plot_embedding) AS with_embedding,
       count(*) FILTER (WHERE len(plot_embedding) = 384 AND list_bool_or(list_transform(plot_embedding, lambda x: x <> 0))) AS valid_embedding
FROM movies
