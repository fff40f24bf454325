WITH {{feed_reports}},
{{distinct_adds}}
SELECT add_id, cart_id, adds.product_id, added_at, updated_at AS last_zero_at, inventory_id
FROM adds JOIN reports
  ON reports.product_id = adds.product_id AND updated_at BETWEEN added_at - INTERVAL 24 HOUR AND added_at
WHERE available_stock = 0
QUALIFY row_number() OVER (PARTITION BY add_id ORDER BY updated_at DESC, inventory_id) = 1
