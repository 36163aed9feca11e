-- Postings: distinct (path, term, doc_id).
WITH occ AS (
WITH t AS (
  SELECT _id, 'title' AS path, regexp_extract_all(lower(replace(title, 'İ', 'i̇')), '[\p{L}\p{M}\p{Nd}]+') AS toks FROM movies
  UNION ALL SELECT _id, 'plot', regexp_extract_all(lower(replace(plot, 'İ', 'i̇')), '[\p{L}\p{M}\p{Nd}]+') FROM movies
  UNION ALL SELECT _id, 'fullplot', regexp_extract_all(lower(replace(fullplot, 'İ', 'i̇')), '[\p{L}\p{M}\p{Nd}]+') FROM movies
  UNION ALL SELECT _id, 'genres', flatten(list_transform(list_filter(genres, lambda g: g IS NOT NULL),
                                                       lambda g: regexp_extract_all(lower(replace(g, 'İ', 'i̇')), '[\p{L}\p{M}\p{Nd}]+')))
            FROM movies)
SELECT path, unnest(toks) AS term, _id AS doc_id FROM t WHERE toks IS NOT NULL
)
SELECT DISTINCT path, term, doc_id FROM occ
