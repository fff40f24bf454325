WITH {{guarded_stock}}
SELECT coalesce(warehouse_id, '') AS warehouse_id, count(*) AS records,
       coalesce(sum(available * price::DECIMAL(38, 2)), 0)::DECIMAL(38, 2) AS available_value,
       coalesce(sum(reserved * price::DECIMAL(38, 2)), 0)::DECIMAL(38, 2) AS reserved_value,
       coalesce(sum(damaged * price::DECIMAL(38, 2)), 0)::DECIMAL(38, 2) AS damaged_value,
       count(*) - count(price) AS unpriced_records,
       coalesce(sum(available::BIGINT + reserved + damaged) FILTER (price IS NULL), 0)::BIGINT AS unpriced_units
FROM guarded_stock LEFT JOIN products ON products._id = product_id AND price >= 0
GROUP BY 1
