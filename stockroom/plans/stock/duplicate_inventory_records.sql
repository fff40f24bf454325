WITH {{guarded_stock}}
SELECT product_id, warehouse_id, batch_number, count(*) AS records, min(_id) AS first_id, max(_id) AS last_id,
       sum(available)::BIGINT AS available, max(guarded_stock.available) AS max_available
FROM guarded_stock
WHERE product_id <> '' AND warehouse_id <> '' AND batch_number <> ''
GROUP BY ALL
HAVING count(*) > 1
