WITH {{basket_pairs}}
SELECT *, carts / carts_a AS confidence_ab, carts / carts_b AS confidence_ba,
       carts * (SELECT count(DISTINCT cart_id) FROM baskets) / (carts_a * carts_b) AS lift
FROM basket_pairs
