WITH {{versions}},
{{distinct_adds}},
spans AS (SELECT *, lead(updated_at) OVER (PARTITION BY inventory_id ORDER BY updated_at) AS until FROM versions)
SELECT add_id, adds.product_id, added_at, count(inventory_id) AS records,
       coalesce(sum(available_stock), 0)::BIGINT AS available
FROM adds LEFT JOIN spans
  ON spans.product_id = adds.product_id AND updated_at <= added_at
 AND added_at < coalesce(until, TIMESTAMP 'infinity')
GROUP BY ALL
