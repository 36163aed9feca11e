-- The order with number 10000 and the lowest _id.
SELECT _id, pk, order_number, status, total FROM shop_orders WHERE pk = 10000 ORDER BY _id LIMIT 1
