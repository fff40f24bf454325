WITH {{guarded_stock}}
SELECT *, damaged / units AS damage_rate
FROM (SELECT batch_number, count(*) AS records, count(DISTINCT product_id) AS products,
             count(DISTINCT warehouse_id) AS warehouses,
             sum(available::BIGINT + reserved + damaged)::BIGINT AS units, sum(damaged)::BIGINT AS damaged
      FROM guarded_stock WHERE batch_number <> '' GROUP BY batch_number)
WHERE units > 0 AND damaged * 10 >= units
