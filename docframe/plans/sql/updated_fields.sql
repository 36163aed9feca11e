-- One row per field set or removed by each distinct update event.
WITH u AS (SELECT DISTINCT ON (_id) * FROM order_changes
           WHERE operation_type = 'update' AND update_description IS NOT NULL)
SELECT _id, document_key._id AS doc_id, seq, f.field AS field, 'updated' AS change, f.value_json AS value_json
FROM (SELECT *, unnest(update_description.updated_fields) AS f FROM u)
UNION ALL
SELECT _id, document_key._id AS doc_id, seq, r AS field, 'removed' AS change, CAST(NULL AS VARCHAR) AS value_json
FROM (SELECT *, unnest(update_description.removed_fields) AS r FROM u)
