WITH {{stored_lines}},
{{distinct_adds}}
SELECT * FROM stored_lines
UNION ALL
SELECT cart_id,
       (coalesce(len(elements), 0) + row_number() OVER (PARTITION BY cart_id ORDER BY added_at, add_id))::INTEGER,
       product_id, name, price
FROM adds JOIN products ON _id = product_id LEFT JOIN carts USING (cart_id)
WHERE carts.cart_id IS NULL OR elements IS NOT NULL
