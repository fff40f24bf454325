raw_feed AS (
    SELECT printf('INV-%06d', n) AS inventory_id,
           printf('PROD-%05d', n % 250 + 1) AS product_id,
           printf('WH-%03d', n % 8 + 1) AS warehouse_id,
           CASE WHEN n % 1000 <> 5 THEN (3 * n % 500)::VARCHAR END AS available_stock,
           (n % 40)::VARCHAR AS reserved_stock,
           (n % 10)::VARCHAR AS damaged_stock,
           (2 * n % 120 + 10)::VARCHAR AS reorder_level,
           CASE WHEN n % 1000 = 7 THEN 'bad-ts'
                ELSE printf('2026-01-%02dT%02d:00:00Z', n % 28 + 1, n % 24) END AS last_updated,
           printf('BATCH-%04d', n % 50 + 1) AS batch_number
    FROM (SELECT row_number() OVER () AS n FROM inventory_feed)
)
