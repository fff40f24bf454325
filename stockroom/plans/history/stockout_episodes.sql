WITH {{versions}},
ends AS (
    SELECT *, first(CASE WHEN available_stock > 0 THEN {ended_at: updated_at, restocked_to: available_stock} END
                    IGNORE NULLS)
                  OVER (PARTITION BY inventory_id ORDER BY updated_at
                        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS restock
    FROM versions
)
SELECT inventory_id, min(updated_at) AS started_at, arg_min(product_id, updated_at) AS product_id,
       arg_min(warehouse_id, updated_at) AS warehouse_id, count(*) AS versions,
       restock.ended_at AS ended_at, restock.restocked_to AS restocked_to,
       (epoch_us(restock.ended_at) - epoch_us(started_at)) // 1000000 AS duration_seconds
FROM ends
WHERE available_stock = 0
GROUP BY inventory_id, restock
