-- Status of each distinct change event: the first rule that applies.
SELECT _id, operation_type, seq,
       CASE WHEN operation_type IN ('invalidate', 'drop') THEN 'control'
            WHEN operation_type NOT IN ('insert', 'update', 'replace', 'delete') THEN 'unknown_operation'
            WHEN document_key IS NULL OR document_key._id IS NULL THEN 'missing_key'
            WHEN operation_type IN ('insert', 'replace') AND full_document IS NULL THEN 'missing_document'
            WHEN operation_type = 'update' AND update_description IS NULL THEN 'missing_update'
            WHEN full_document._id IS NOT NULL AND full_document._id <> document_key._id THEN 'key_mismatch'
            ELSE 'ok' END AS status
FROM (SELECT DISTINCT ON (_id) * FROM order_changes)
