WITH {{stored_lines}},
{{guarded_stock}},
wants AS (SELECT cart_id, product_id, count(*) AS units FROM stored_lines WHERE product_id IS NOT NULL GROUP BY ALL),
supply AS (SELECT product_id, sum(available)::BIGINT AS supply FROM guarded_stock GROUP BY ALL)
SELECT product_id, sum(units)::BIGINT AS wanted, count(*) AS carts, coalesce(supply, 0) AS available,
       greatest(wanted - available, 0) AS shortage,
       count(*) FILTER (units > coalesce(supply, 0)) AS blocked_carts
FROM wants LEFT JOIN supply USING (product_id)
GROUP BY product_id, supply
