inventory_id AS _id, inventory_id, product_id, warehouse_id, available_stock AS available,
reserved_stock AS reserved, damaged_stock AS damaged, reorder_level,
strftime(updated_at, '%Y-%m-%dT%H:%M:%SZ') AS last_updated, batch_number
