WITH RECURSIVE {{basket_pairs}},
holdings (cart_id, items) AS (
    SELECT cart_id, [product_id] FROM baskets
    UNION ALL
    SELECT holdings.cart_id, list_append(items, product_id) AS grown
    FROM holdings JOIN baskets ON baskets.cart_id = holdings.cart_id AND product_id > items[-1]
    QUALIFY count(*) OVER (PARTITION BY grown) >= 10
)
SELECT array_to_string(items, ',') AS products, len(items)::INTEGER AS size, count(*) AS carts
FROM holdings
WHERE len(items) > 1
GROUP BY items
