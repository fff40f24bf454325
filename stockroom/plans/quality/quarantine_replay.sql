WITH {{feed_reports}},
mended AS (
    SELECT cleansed.* REPLACE (
               CASE WHEN blank_product_id THEN trim(stored.product_id, ' ')
                    ELSE cleansed.product_id END AS product_id,
               CASE WHEN blank_warehouse_id THEN trim(stored.warehouse_id, ' ')
                    ELSE cleansed.warehouse_id END AS warehouse_id)
    FROM cleansed JOIN inventory_store AS stored ON stored._id = cleansed.inventory_id
    WHERE blank_id AND NOT blank_inventory_id AND updated_at IS NOT NULL
)
SELECT DISTINCT {{report_columns}},
       CASE WHEN NOT blank_warehouse_id THEN 'product_id' WHEN NOT blank_product_id THEN 'warehouse_id'
            ELSE 'both' END AS filled
FROM mended
WHERE product_id <> '' AND warehouse_id <> ''
