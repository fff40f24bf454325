-- A merge patch leaves out the null fields, at both levels.
SELECT _id,
       json_merge_patch('{}', to_json({
           _id: _id, inventory_id: inventory_id, product_id: product_id, warehouse_id: warehouse_id,
           stock: stock, last_updated: last_updated, batch_number: batch_number,
           pipeline_loaded_at: strftime(make_timestamp(epoch_us(pipeline_loaded_at)), '%Y-%m-%dT%H:%M:%S.%gZ')
       }))::VARCHAR AS doc
FROM inventory_store
