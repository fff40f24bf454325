WITH {{feed_reports}}
SELECT raw.inventory_id, raw.product_id, raw.warehouse_id, raw.available_stock, raw.reserved_stock,
       raw.damaged_stock, raw.reorder_level, raw.last_updated, raw.batch_number, load_no,
       concat_ws(',',
                 CASE WHEN blank_inventory_id THEN 'blank:inventory_id' END,
                 CASE WHEN blank_product_id THEN 'blank:product_id' END,
                 CASE WHEN blank_warehouse_id THEN 'blank:warehouse_id' END,
                 CASE WHEN updated_at IS NULL THEN 'bad_timestamp:last_updated' END) AS reasons
FROM cleansed
WHERE NOT is_valid
