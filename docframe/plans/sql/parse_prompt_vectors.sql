-- Parse each prompt's serialized vector and flag unusable ones.
WITH p AS (SELECT prompt_id, prompt, query_vector,
                  CASE WHEN json_valid(query_vector) AND json_type(query_vector::JSON) = 'ARRAY'
                       THEN TRY_CAST(query_vector::JSON AS DOUBLE[]) END AS v
           FROM prompts),
s AS (SELECT *, CASE WHEN query_vector IS NULL THEN 'missing'
                     WHEN v IS NULL OR list_bool_or(list_transform(v, lambda x: x IS NULL OR isnan(x) OR isinf(x))) THEN 'unparseable'
                     WHEN len(v) <> 384 THEN 'bad_dimension'
                     ELSE 'ok' END AS status
      FROM p)
SELECT prompt_id, prompt, status,
       CASE WHEN status IN ('ok', 'bad_dimension') THEN CAST(len(v) AS INTEGER) END AS dims,
       CASE WHEN status IN ('ok', 'bad_dimension') THEN CAST(v AS FLOAT[]) END AS vector
FROM s
