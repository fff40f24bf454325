WITH {{distinct_adds}}
SELECT add_id, cart_id, (row_number() OVER in_turn)::INTEGER AS line_no, product_id, name, price,
       coalesce(sum(price) OVER in_turn, 0)::DECIMAL(38, 2) AS running_total
FROM adds JOIN products ON _id = product_id
WINDOW in_turn AS (PARTITION BY cart_id ORDER BY added_at, add_id)
