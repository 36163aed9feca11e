-- Orders whose status is not exactly CANCELLED (a null status stays).
SELECT _id, pk, status FROM shop_orders WHERE NOT coalesce(status = 'CANCELLED', false)
