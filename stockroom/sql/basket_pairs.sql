baskets AS (SELECT DISTINCT cart_id, product_id FROM cart_adds WHERE product_id <> ''),
supports AS (SELECT product_id, count(*) AS carts FROM baskets GROUP BY product_id),
basket_pairs AS (
    SELECT product_a, product_b, shared.carts, a.carts AS carts_a, b.carts AS carts_b
    FROM (SELECT one.product_id AS product_a, other.product_id AS product_b, count(*) AS carts
          FROM baskets AS one JOIN baskets AS other
            ON one.cart_id = other.cart_id AND one.product_id < other.product_id
          GROUP BY ALL) AS shared
    JOIN supports AS a ON a.product_id = product_a
    JOIN supports AS b ON b.product_id = product_b
    WHERE shared.carts >= 3
)
