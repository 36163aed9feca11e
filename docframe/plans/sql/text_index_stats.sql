-- Per indexed path: coverage, distinct terms and postings.
WITH occ AS (
WITH t AS (
  SELECT _id, 'title' AS path, regexp_extract_all(lower(replace(title, 'İ', 'i̇')), '[\p{L}\p{M}\p{Nd}]+') AS toks FROM movies
  UNION ALL SELECT _id, 'plot', regexp_extract_all(lower(replace(plot, 'İ', 'i̇')), '[\p{L}\p{M}\p{Nd}]+') FROM movies
  UNION ALL SELECT _id, 'fullplot', regexp_extract_all(lower(replace(fullplot, 'İ', 'i̇')), '[\p{L}\p{M}\p{Nd}]+') FROM movies
  UNION ALL SELECT _id, 'genres', flatten(list_transform(list_filter(genres, lambda g: g IS NOT NULL),
                                                       lambda g: regexp_extract_all(lower(replace(g, 'İ', 'i̇')), '[\p{L}\p{M}\p{Nd}]+')))
            FROM movies)
SELECT path, unnest(toks) AS term, _id AS doc_id FROM t WHERE toks IS NOT NULL
),
post AS (SELECT DISTINCT path, term, doc_id FROM occ),
paths AS (SELECT * FROM (VALUES ('title'), ('plot'), ('fullplot'), ('genres')) AS p(path)),
per AS (SELECT path, count(DISTINCT doc_id) AS indexed_documents, count(DISTINCT term) AS terms, count(*) AS postings
        FROM post GROUP BY path)
SELECT paths.path, (SELECT count(*) FROM movies) AS documents,
       coalesce(per.indexed_documents, 0) AS indexed_documents,
       (SELECT count(*) FROM movies) - coalesce(per.indexed_documents, 0) AS unindexed_documents,
       coalesce(per.terms, 0) AS terms, coalesce(per.postings, 0) AS postings
FROM paths LEFT JOIN per ON per.path = paths.path
