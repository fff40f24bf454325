WITH {{feed_reports}},
states AS (
    SELECT inventory_id, loads.load_no, product_id, warehouse_id, available_stock, reorder_level, updated_at,
           available_stock <= reorder_level AS is_low
    FROM (SELECT DISTINCT load_no FROM reports) AS loads JOIN reports ON reports.load_no <= loads.load_no
    QUALIFY row_number() OVER (PARTITION BY inventory_id, loads.load_no ORDER BY {{newest_first}}) = 1
)
SELECT inventory_id, load_no, CASE WHEN is_low THEN 'raised' ELSE 'cleared' END AS event,
       product_id, warehouse_id, available_stock, reorder_level, updated_at
FROM states
QUALIFY is_low <> lag(is_low, 1, false) OVER (PARTITION BY inventory_id ORDER BY load_no)
