-- The whole warehouses collection as one document.
SELECT list(struct_pack(_id := _id, region := value.region, warehouse := value.warehouse) ORDER BY _id) AS warehouses,
       count(*) AS warehouse_count
FROM warehouses
