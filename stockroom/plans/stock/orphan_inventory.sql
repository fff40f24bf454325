SELECT _id, product_id, warehouse_id, stock.available AS available,
       CASE WHEN product_id <> '' THEN 'not_in_catalog' ELSE 'no_product_id' END AS reason
FROM inventory_store
WHERE NOT EXISTS (SELECT 1 FROM products WHERE products._id = product_id)
