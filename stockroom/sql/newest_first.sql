updated_at DESC, product_id DESC, warehouse_id DESC, available_stock DESC, reserved_stock DESC,
damaged_stock DESC, reorder_level DESC, batch_number DESC NULLS LAST
