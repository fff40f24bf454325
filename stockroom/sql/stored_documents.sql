stored_documents AS (
    SELECT _id, inventory_id, product_id, warehouse_id, stock.available AS available,
           stock.reserved AS reserved, stock.damaged AS damaged, stock.reorder_level AS reorder_level,
           last_updated, batch_number, make_timestamp(epoch_us(pipeline_loaded_at)) AS loaded_at
    FROM inventory_store
)
