WITH {{distinct_adds}},
{{guarded_stock}},
queue AS (
    SELECT add_id, cart_id, product_id,
           row_number() OVER (PARTITION BY product_id ORDER BY added_at, add_id) AS queue_position
    FROM adds WHERE product_id IS NOT NULL
),
supply AS (SELECT *, sum(available) OVER (PARTITION BY product_id ORDER BY _id) AS upto FROM guarded_stock)
SELECT queue.*, _id AS served_by, warehouse_id
FROM queue LEFT JOIN supply
  ON supply.product_id = queue.product_id AND queue_position > upto - available AND queue_position <= upto
