-- Top-5 per prompt re-sorted by year, newest first.
WITH q AS (
  SELECT prompt_id, TRY_CAST(query_vector::JSON AS DOUBLE[]) AS v FROM prompts
  WHERE json_valid(query_vector) AND json_type(query_vector::JSON) = 'ARRAY'),
q2 AS (SELECT * FROM q WHERE len(v) = 384 AND list_bool_or(list_transform(v, lambda x: x <> 0))
         AND NOT list_bool_or(list_transform(v, lambda x: x IS NULL OR isnan(x) OR isinf(x)))),
m AS (SELECT _id, title, year, genres, fullplot, CAST(plot_embedding AS DOUBLE[]) AS v FROM movies
      WHERE len(plot_embedding) = 384 AND list_bool_or(list_transform(plot_embedding, lambda x: x <> 0))),
s AS (SELECT q2.prompt_id, m._id, list_cosine_similarity(q2.v, m.v) AS score, m.title, m.year, m.genres, m.fullplot
      FROM q2, m),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY prompt_id ORDER BY score DESC, _id) AS INTEGER) AS rank FROM s)
SELECT prompt_id, CAST(row_number() OVER (PARTITION BY prompt_id ORDER BY year DESC NULLS LAST, score DESC, _id) AS INTEGER) AS position,
       rank, _id, score, title, year
FROM r WHERE rank <= 5
