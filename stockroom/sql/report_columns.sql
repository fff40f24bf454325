inventory_id, product_id, warehouse_id, available_stock, reserved_stock, damaged_stock,
reorder_level, batch_number, updated_at
