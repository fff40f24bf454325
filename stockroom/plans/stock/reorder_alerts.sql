WITH {{guarded_stock}}
SELECT stock._id, warehouse_id, product_id, name, available, reorder_level,
       reorder_level - available AS shortfall,
       CASE WHEN available = 0 THEN 'out_of_stock' ELSE 'low' END AS status,
       row_number() OVER (PARTITION BY warehouse_id ORDER BY shortfall DESC, stock._id) AS priority
FROM guarded_stock AS stock LEFT JOIN products ON products._id = product_id
WHERE available <= reorder_level
