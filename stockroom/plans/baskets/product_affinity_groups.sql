WITH RECURSIVE {{basket_pairs}},
links AS (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS other
    FROM basket_pairs WHERE carts * 5 >= carts_a + carts_b - carts
),
reaches (product_id, reached) AS (
    SELECT product_id, product_id FROM supports
    UNION
    SELECT reaches.product_id, other FROM reaches JOIN links ON links.product_id = reached
)
SELECT product_id, min(reached) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.product_id = reaches.product_id) AS links
FROM reaches
GROUP BY product_id
