WITH {{distinct_adds}}
SELECT added_at::DATE AS day,
       (row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, product_id))::INTEGER AS position,
       product_id, name, count(*) AS adds, count(DISTINCT cart_id) AS carts,
       (count(*) * price::DECIMAL(38, 2))::DECIMAL(38, 2) AS added_value
FROM adds JOIN products ON _id = product_id
GROUP BY day, product_id, name, price
QUALIFY position <= 10
