WITH {{versions}},
centred AS (
    SELECT inventory_id, updated_at, available_stock,
           median(available_stock::DOUBLE) OVER (PARTITION BY inventory_id) AS median_available
    FROM versions
    QUALIFY count(*) OVER (PARTITION BY inventory_id) >= 8
)
SELECT *, median(abs(available_stock - median_available)) OVER (PARTITION BY inventory_id) AS spread,
       abs(available_stock - median_available) / greatest(spread, 1) AS score
FROM centred
QUALIFY score > 10
