WITH books AS (WITH {{versions}} SELECT * FROM versions),
scans AS (
    WITH {{typed_reports}}
    SELECT {{report_columns}} FROM reports
    QUALIFY row_number() OVER (PARTITION BY inventory_id, updated_at ORDER BY {{newest_first}}) = 1
)
SELECT scans.inventory_id, scans.updated_at AS scanned_at, scans.product_id, scans.warehouse_id,
       scans.available_stock AS scanned, books.updated_at AS booked_at, books.available_stock AS booked,
       scanned - booked AS difference,
       CASE WHEN booked IS NULL THEN 'unbooked'
            WHEN scans.product_id <> books.product_id THEN 'other_product'
            WHEN scans.warehouse_id <> books.warehouse_id THEN 'other_warehouse'
            WHEN difference < 0 THEN 'short' WHEN difference > 0 THEN 'over' ELSE 'agrees' END AS status
FROM scans ASOF LEFT JOIN books ON scans.inventory_id = books.inventory_id AND scans.updated_at >= books.updated_at
