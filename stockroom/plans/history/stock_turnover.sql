WITH {{versions}},
standing AS (
    SELECT product_id, available_stock::BIGINT AS units,
           epoch_us(greatest(updated_at, TIMESTAMP '2026-01-05')) AS since,
           epoch_us(least(lead(updated_at) OVER in_time, TIMESTAMP '2026-03-30')) AS until,
           CASE WHEN updated_at >= TIMESTAMP '2026-01-05'
                THEN greatest(lag(available_stock) OVER in_time - units, 0) ELSE 0 END AS fall
    FROM versions
    WINDOW in_time AS (PARTITION BY inventory_id ORDER BY updated_at)
    QUALIFY since < until
),
-- Each interval with stock counts for the part that no earlier one covers.
covered AS (
    SELECT product_id,
           greatest(until - greatest(since, max(until) OVER (
               PARTITION BY product_id ORDER BY since ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), 0) AS time
    FROM standing WHERE units > 0
)
SELECT product_id,
       sum(units::HUGEINT * (until - since))::DOUBLE / 7257600000000 AS average_stock,
       coalesce(any_value(time), 0)::DOUBLE / 7257600000000 AS in_stock_share,
       sum(fall)::BIGINT AS units_out,
       units_out / nullif(average_stock, 0) AS turnover
FROM standing LEFT JOIN (SELECT product_id, sum(time) AS time FROM covered GROUP BY product_id) USING (product_id)
GROUP BY product_id
