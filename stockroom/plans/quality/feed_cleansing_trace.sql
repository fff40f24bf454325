WITH {{feed_reports}},
outcomes AS (
    SELECT unnest(['inventory_id', 'product_id', 'warehouse_id', 'available_stock', 'reserved_stock',
                   'damaged_stock', 'reorder_level', 'last_updated', 'batch_number']) AS column_name,
           unnest([raw.inventory_id, raw.product_id, raw.warehouse_id, raw.available_stock, raw.reserved_stock,
                   raw.damaged_stock, raw.reorder_level, raw.last_updated, raw.batch_number]) AS came,
           unnest([inventory_id, product_id, warehouse_id, available_stock::VARCHAR, reserved_stock::VARCHAR,
                   damaged_stock::VARCHAR, reorder_level::VARCHAR,
                   CASE WHEN updated_at IS NOT NULL THEN last_updated END, batch_number]) AS became,
           unnest([blank_inventory_id, blank_product_id, blank_warehouse_id, false, false, false, false,
                   updated_at IS NULL, false]) AS rejects
    FROM cleansed
)
SELECT column_name, came AS raw, became AS cleansed, rejects, count(*) AS row_count
FROM outcomes
WHERE rejects OR came IS DISTINCT FROM became
GROUP BY ALL
