WITH {{feed_reports}}
SELECT load_no, coalesce(warehouse_id, '') AS warehouse_id,
       count(*) AS input_rows,
       count(*) FILTER (NOT is_valid) AS rejected_rows,
       count(*) FILTER (blank_inventory_id) AS blank_inventory_id,
       count(*) FILTER (blank_product_id) AS blank_product_id,
       count(*) FILTER (blank_warehouse_id) AS blank_warehouse_id,
       count(*) FILTER (updated_at IS NULL) AS bad_timestamp,
       count(DISTINCT inventory_id) FILTER (is_valid) AS records,
       rejected_rows / input_rows AS reject_rate
FROM cleansed
GROUP BY 1, 2
