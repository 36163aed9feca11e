-- Products of the order's category whose name matches ^widget case-insensitively.
WITH g AS (
  SELECT category AS k, list(struct_pack(_id := _id, name := name, category := category) ORDER BY _id) AS m
  FROM products WHERE category IS NOT NULL AND regexp_matches(name, '^widget', 'i') GROUP BY 1)
SELECT o._id, o.order_number, o.category, coalesce(g.m, []) AS matching_products
FROM shop_orders o LEFT JOIN g ON g.k = o.category
