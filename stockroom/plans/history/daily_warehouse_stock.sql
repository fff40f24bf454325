WITH {{versions}},
spans AS (SELECT *, lead(updated_at) OVER (PARTITION BY inventory_id ORDER BY updated_at) AS until FROM versions)
SELECT day, warehouse_id, count(*) AS records, sum(available_stock)::BIGINT AS available,
       sum(reserved_stock)::BIGINT AS reserved, sum(damaged_stock)::BIGINT AS damaged,
       count(*) FILTER (available_stock = 0) AS out_of_stock
FROM (SELECT DISTINCT updated_at::DATE AS day FROM versions)
JOIN spans ON updated_at::DATE <= day AND day < coalesce(until::DATE, DATE 'infinity')
GROUP BY ALL
