WITH {{guarded_stock}}
SELECT ['product_warehouse', 'product', 'warehouse', 'total'][grouping(product, warehouse) + 1] AS level,
       coalesce(product, '*') AS product_id, coalesce(warehouse, '*') AS warehouse_id,
       count(*) AS records,
       coalesce(sum(available), 0)::BIGINT AS available,
       coalesce(sum(reserved), 0)::BIGINT AS reserved,
       coalesce(sum(damaged), 0)::BIGINT AS damaged,
       count(*) FILTER (available <= reorder_level) AS low_records
FROM (SELECT *, coalesce(product_id, '') AS product, coalesce(warehouse_id, '') AS warehouse FROM guarded_stock)
GROUP BY CUBE (product, warehouse)
