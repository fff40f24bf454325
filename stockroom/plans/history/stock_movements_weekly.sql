WITH {{versions}},
changes AS (
    SELECT *, available_stock::BIGINT - lag(available_stock)
                  OVER (PARTITION BY inventory_id ORDER BY updated_at) AS change
    FROM versions
)
SELECT product_id, date_trunc('week', updated_at)::DATE AS week_start, count(*) AS changes,
       count(*) FILTER (change > 0) AS restocks, sum(greatest(change, 0))::BIGINT AS units_in,
       sum(greatest(-change, 0))::BIGINT AS units_out
FROM changes
WHERE change IS NOT NULL
GROUP BY ALL
