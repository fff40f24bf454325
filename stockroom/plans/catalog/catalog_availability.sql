WITH {{guarded_stock}}
SELECT products._id AS product_id, name, price, count(stock._id) AS records,
       coalesce(sum(stock.available), 0)::BIGINT AS available,
       count(DISTINCT warehouse_id) FILTER (stock.available > 0) AS stocked_warehouses,
       CASE WHEN count(stock._id) = 0 THEN 'untracked' WHEN sum(stock.available) = 0 THEN 'out_of_stock'
            WHEN sum(stock.available) <= sum(reorder_level) THEN 'low' ELSE 'in_stock' END AS status
FROM products LEFT JOIN guarded_stock AS stock ON stock.product_id = products._id
GROUP BY 1, 2, 3
