-- Left outer equality join of orders to products on value.product_id.
SELECT o._id AS order_id, o.value.product_id AS product_id, p._id AS product_doc_id,
       p.name AS product_name, p.category AS product_category
FROM shop_orders o LEFT JOIN products p ON p.value.product_id = o.value.product_id
