WITH {{versions}},
marked AS (
    SELECT *,
           (product_id, warehouse_id, available_stock, reserved_stock, damaged_stock, reorder_level,
            batch_number) AS state,
           state IS DISTINCT FROM lag(state) OVER (PARTITION BY inventory_id ORDER BY updated_at) AS opens
    FROM versions
),
numbered AS (
    SELECT *, max(CASE WHEN opens THEN updated_at END)
                  OVER (PARTITION BY inventory_id ORDER BY updated_at) AS valid_from
    FROM marked
),
periods AS (
    SELECT * EXCLUDE (updated_at, state, opens), count(*) AS versions FROM numbered GROUP BY ALL
)
SELECT inventory_id, valid_from, lead(valid_from) OVER (PARTITION BY inventory_id ORDER BY valid_from) AS valid_to,
       * EXCLUDE (inventory_id, valid_from)
FROM periods
