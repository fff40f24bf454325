WITH quantities AS (
    SELECT _id, unnest(['stock.available', 'stock.reserved', 'stock.damaged', 'stock.reorder_level']) AS path,
           unnest([stock.available, stock.reserved, stock.damaged, stock.reorder_level]) AS units
    FROM inventory_store WHERE stock IS NOT NULL
)
SELECT _id, path, 'missing' AS problem, NULL::DOUBLE AS value
FROM (SELECT _id, unnest(['inventory_id', 'product_id', 'warehouse_id', 'stock', 'last_updated']) AS path,
             unnest([inventory_id, product_id, warehouse_id, stock::VARCHAR, last_updated]) AS text
      FROM inventory_store)
WHERE text IS NULL
UNION ALL
SELECT _id, path, CASE WHEN units < 0 THEN 'below_minimum' ELSE 'missing' END, units
FROM quantities
WHERE units IS NULL OR units < 0
