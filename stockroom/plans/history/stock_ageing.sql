WITH {{versions}},
changes AS (
    SELECT *, available_stock::BIGINT - coalesce(lag(available_stock) OVER record, 0) AS change
    FROM versions WHERE updated_at < TIMESTAMP '2026-03-30'
    WINDOW record AS (PARTITION BY inventory_id ORDER BY updated_at)
),
receipts AS (
    SELECT inventory_id, updated_at AS received_at, arg_max(product_id, updated_at) OVER whole AS product_id,
           arg_max(warehouse_id, updated_at) OVER whole AS warehouse_id, batch_number,
           least(change, sum(greatest(change, 0)) OVER so_far + sum(least(change, 0)) OVER whole) AS units
    FROM changes
    WINDOW whole AS (PARTITION BY inventory_id), so_far AS (PARTITION BY inventory_id ORDER BY updated_at)
)
SELECT receipts.* REPLACE (units::INTEGER AS units),
       ((epoch_us(TIMESTAMP '2026-03-30') - epoch_us(received_at)) // 86400000000)::INTEGER AS age_days,
       CASE WHEN price >= 0 THEN units::INTEGER * price::DECIMAL(38, 2) END::DECIMAL(38, 2) AS stock_value
FROM receipts LEFT JOIN products ON _id = product_id
WHERE units > 0
