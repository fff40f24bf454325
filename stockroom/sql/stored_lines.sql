carts AS (
    SELECT cart_id,
           CASE WHEN cart IS NULL THEN []
                WHEN NOT json_valid(cart) THEN NULL
                WHEN json_type(cart) = 'NULL' THEN []
                WHEN json_type(cart) = 'ARRAY' THEN json_extract(cart, '$[*]')
           END AS elements
    FROM stored_carts
),
stored_lines AS (
    SELECT cart_id, line_no::INTEGER AS line_no,
           CASE WHEN json_type(line, '$.id') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN line ->> '$.id' END AS product_id,
           CASE WHEN json_type(line, '$.name') = 'VARCHAR' THEN line ->> '$.name' END AS name,
           CASE WHEN json_type(line, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN try_cast(line ->> '$.price' AS DECIMAL(18, 2)) END AS price
    FROM (SELECT cart_id, unnest(elements) AS line, generate_subscripts(elements, 1) AS line_no FROM carts)
)
