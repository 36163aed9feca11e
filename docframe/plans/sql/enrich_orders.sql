-- Every order with dependencies nesting the value of matching products and warehouses.
WITH p AS (SELECT value.product_id AS k, list(struct_pack(value := value) ORDER BY _id) AS a
           FROM products WHERE value.product_id IS NOT NULL GROUP BY 1),
     w AS (SELECT value.region AS k, list(struct_pack(value := value) ORDER BY _id) AS a
           FROM warehouses WHERE value.region IS NOT NULL GROUP BY 1)
SELECT o.*, struct_pack(products_v1 := coalesce(p.a, []), warehouses_v1 := coalesce(w.a, [])) AS dependencies
FROM shop_orders o LEFT JOIN p ON p.k = o.value.product_id LEFT JOIN w ON w.k = o.value.region
