-- JSON type of each change document's order_id, without coercion.
WITH e AS (SELECT DISTINCT ON (_id) * FROM order_changes WHERE full_document IS NOT NULL),
t AS (SELECT _id, document_key._id AS doc_id, full_document.order_id AS txt,
             CASE WHEN json_valid(full_document.order_id) THEN json_type(full_document.order_id::JSON) END AS jt
      FROM e)
SELECT _id, doc_id,
       CASE WHEN txt IS NULL OR jt = 'NULL' THEN 'null'
            WHEN jt IN ('BIGINT', 'UBIGINT') THEN 'number'
            WHEN jt = 'VARCHAR' THEN 'string'
            ELSE 'other' END AS id_type,
       CASE WHEN jt IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(txt AS BIGINT) END AS order_id_number,
       CASE WHEN jt = 'VARCHAR' THEN txt::JSON ->> '$' END AS order_id_text
FROM t
