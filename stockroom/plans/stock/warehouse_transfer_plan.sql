WITH {{guarded_stock}},
balances AS (
    SELECT product_id, warehouse_id, sum(available) - sum(reorder_level) AS balance,
           sum(abs(balance)) OVER (PARTITION BY product_id, sign(balance)
                                   ORDER BY abs(balance) DESC, warehouse_id) AS upto
    FROM guarded_stock
    WHERE product_id IS NOT NULL AND warehouse_id IS NOT NULL
    GROUP BY product_id, warehouse_id
)
SELECT product_id, giver.warehouse_id AS from_warehouse, taker.warehouse_id AS to_warehouse,
       (least(giver.upto, taker.upto)
        - greatest(giver.upto - giver.balance, taker.upto + taker.balance))::BIGINT AS units
FROM balances AS giver JOIN balances AS taker USING (product_id)
WHERE giver.balance > 0 AND taker.balance < 0 AND units > 0
