WITH {{versions}},
falls AS (
    SELECT *, lag(available_stock) OVER (PARTITION BY inventory_id ORDER BY updated_at) - available_stock AS fall
    FROM versions WHERE updated_at < TIMESTAMP '2026-03-30'
)
SELECT inventory_id, arg_max(product_id, updated_at) AS product_id, arg_max(warehouse_id, updated_at) AS warehouse_id,
       arg_max(available_stock, updated_at) AS available,
       coalesce(sum(fall) FILTER (fall > 0 AND updated_at >= TIMESTAMP '2026-03-02'), 0)::BIGINT AS outflow,
       available::BIGINT * 28 / nullif(outflow, 0) AS cover_days
FROM falls
GROUP BY inventory_id
