-- The lowest _id among orders with pk 10000 gets status PAID.
SELECT _id, pk,
       CASE WHEN _id = (SELECT min(_id) FROM shop_orders WHERE pk = 10000) THEN 'PAID' ELSE status END AS status
FROM shop_orders
