-- Each order with the array of whole product documents sharing its product id.
WITH g AS (
  SELECT value.product_id AS k,
         list(struct_pack(_id := _id, value := value, name := name, category := category, price := price) ORDER BY _id) AS products
  FROM products WHERE value.product_id IS NOT NULL GROUP BY 1)
SELECT o._id, o.value.product_id AS product_id, coalesce(g.products, []) AS products
FROM shop_orders o LEFT JOIN g ON g.k = o.value.product_id
