WITH {{feed_reports}},
{{newest_documents}},
{{stored_documents}},
cells AS (
    SELECT _id, is_new,
           unnest(['inventory_id', 'product_id', 'warehouse_id', 'stock.available', 'stock.reserved',
                   'stock.damaged', 'stock.reorder_level', 'last_updated', 'batch_number']) AS field,
           unnest([inventory_id, product_id, warehouse_id, available::VARCHAR, reserved::VARCHAR,
                   damaged::VARCHAR, reorder_level::VARCHAR, last_updated, batch_number]) AS text
    FROM (SELECT *, true AS is_new FROM newest_documents UNION ALL SELECT *, false FROM stored_documents)
)
SELECT _id, field, 'update' AS change, old.text AS old_value, new.text AS new_value
FROM cells AS old JOIN cells AS new USING (_id, field)
WHERE new.is_new AND NOT old.is_new AND old.text IS DISTINCT FROM new.text
UNION ALL
SELECT _id, '_id', 'insert', NULL, _id FROM newest_documents ANTI JOIN stored_documents USING (_id)
