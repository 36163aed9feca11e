-- Enriched order documents through correlated array subqueries (Spark SQL).
-- Orders that share a frequent product or region are split into parts, and the
-- documents they match are repeated for each part, so no task gets them all.
-- Each subquery gathers the matched documents' value, ordered by their _id;
-- no match yields NULL for that array.
WITH product_orders AS (
  SELECT value.product_id AS key, count(*) AS n
  FROM {orders} WHERE value.product_id IS NOT NULL GROUP BY value.product_id),
frequent_products AS (
  SELECT key, ceil(n / :split_rows) AS parts
  FROM product_orders WHERE n > :split_rows ORDER BY n DESC, key LIMIT :most_split),
region_orders AS (
  SELECT value.region AS key, count(*) AS n
  FROM {orders} WHERE value.region IS NOT NULL GROUP BY value.region),
frequent_regions AS (
  SELECT key, ceil(n / :split_rows) AS parts
  FROM region_orders WHERE n > :split_rows ORDER BY n DESC, key LIMIT :most_split),
spread_orders AS (
  SELECT /*+ BROADCAST(p), BROADCAST(r) */ o._id, o.pk, o.value,
         pmod(xxhash64(o._id), coalesce(p.parts, 1)) AS product_part,
         pmod(xxhash64(o._id), coalesce(r.parts, 1)) AS region_part
  FROM {orders} o
  LEFT JOIN frequent_products p ON o.value.product_id = p.key
  LEFT JOIN frequent_regions r ON o.value.region = r.key),
repeated_products AS (
  SELECT /*+ BROADCAST(f) */ p._id, p.value, explode(sequence(0L, coalesce(f.parts, 1L) - 1)) AS part
  FROM {products} p LEFT JOIN frequent_products f ON p.value.product_id = f.key),
repeated_warehouses AS (
  SELECT /*+ BROADCAST(f) */ w._id, w.value, explode(sequence(0L, coalesce(f.parts, 1L) - 1)) AS part
  FROM {warehouses} w LEFT JOIN frequent_regions f ON w.value.region = f.key)
SELECT
  o._id,
  o.pk,
  named_struct(
    'products_v1', (
      SELECT CASE WHEN count(*) = 0 THEN NULL
                  ELSE transform(sort_array(collect_list(named_struct('o', p._id, 'v', named_struct('value', p.value)))), m -> m.v)
             END
      FROM repeated_products p
      WHERE p.value.product_id = o.value.product_id AND p.part = o.product_part),
    'warehouses_v1', (
      SELECT CASE WHEN count(*) = 0 THEN NULL
                  ELSE transform(sort_array(collect_list(named_struct('o', w._id, 'v', named_struct('value', w.value)))), m -> m.v)
             END
      FROM repeated_warehouses w
      WHERE w.value.region = o.value.region AND w.part = o.region_part)
  ) AS dependencies
FROM spread_orders o
