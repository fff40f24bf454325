WITH {{feed_reports}},
heard AS (
    SELECT inventory_id AS _id, max(updated_at) AS last_report
    FROM reports WHERE updated_at < TIMESTAMP '2026-03-30' GROUP BY ALL
)
SELECT _id, product_id, warehouse_id, stock.available AS available, last_report,
       ((epoch_us(TIMESTAMP '2026-03-30') - epoch_us(last_report)) // 86400000000)::INTEGER AS silent_days
FROM inventory_store LEFT JOIN heard USING (_id)
WHERE last_report IS NULL OR last_report < TIMESTAMP '2026-02-28'
