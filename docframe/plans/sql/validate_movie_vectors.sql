-- Presence, dimension and zero check of each plot embedding.
SELECT _id, CAST(len(plot_embedding) AS INTEGER) AS dims,
       sqrt(list_sum(list_transform(plot_embedding, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE)))) AS norm,
       CASE WHEN plot_embedding IS NULL THEN 'missing'
            WHEN len(plot_embedding) <> 384 THEN 'bad_dimension'
            WHEN list_bool_and(list_transform(plot_embedding, lambda x: x = 0)) THEN 'zero'
            ELSE 'ok' END AS status
FROM movies
