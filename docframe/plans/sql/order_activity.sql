SELECT date_trunc('hour', cluster_time) AS hour,
       count(*) FILTER (operation_type = 'insert') AS inserts, count(*) FILTER (operation_type = 'update') AS updates,
       count(*) FILTER (operation_type = 'replace') AS replaces, count(*) FILTER (operation_type = 'delete') AS deletes,
       count(DISTINCT document_key._id) AS orders,
       coalesce(sum(full_document.total) FILTER (operation_type = 'insert'), 0) AS new_value
FROM (SELECT DISTINCT ON (_id) * FROM order_changes)
WHERE db_name = 'shop' AND coll_name = 'orders' AND operation_type IN ('insert', 'update', 'replace', 'delete')
GROUP BY 1
