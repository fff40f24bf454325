WITH {{guarded_stock}},
valued AS (
    SELECT product_id, sum(available)::BIGINT AS units,
           (units * price::DECIMAL(38, 2))::DECIMAL(38, 2) AS stock_value
    FROM guarded_stock JOIN products ON products._id = product_id
    GROUP BY product_id, price
),
ranked AS (
    SELECT *, row_number() OVER by_value AS position, sum(stock_value) OVER by_value AS so_far,
           sum(stock_value) OVER () AS total
    FROM valued
    WHERE stock_value > 0
    WINDOW by_value AS (ORDER BY stock_value DESC, product_id)
)
SELECT product_id, units, stock_value, position, so_far::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN (so_far - stock_value) * 5 < total * 4 THEN 'A'
            WHEN (so_far - stock_value) * 20 < total * 19 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
