-- Per order: products and warehouses sharing its keys, and the matched warehouse names.
SELECT o._id, o.pk, o.value.product_id AS product_id, o.value.region AS region,
       (SELECT count(*) FROM products p WHERE p.value.product_id = o.value.product_id) AS product_matches,
       (SELECT count(*) FROM warehouses w WHERE w.value.region = o.value.region) AS warehouse_matches,
       coalesce((SELECT string_agg(w.value.warehouse, '|' ORDER BY w.value.warehouse)
                 FROM warehouses w
                 WHERE w.value.region = o.value.region AND w.value.warehouse IS NOT NULL), '') AS warehouse_names
FROM shop_orders o
