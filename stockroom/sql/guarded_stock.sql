guarded_stock AS (
    SELECT _id, product_id, warehouse_id, batch_number,
           greatest(coalesce(stock.available, 0), 0) AS available,
           greatest(coalesce(stock.reserved, 0), 0) AS reserved,
           greatest(coalesce(stock.damaged, 0), 0) AS damaged,
           greatest(coalesce(stock.reorder_level, 25), 0) AS reorder_level
    FROM inventory_store
)
