WITH {{stored_lines}},
sums AS (SELECT cart_id, count(price) AS priced, sum(price) AS amount FROM stored_lines GROUP BY cart_id)
SELECT cart_id,
       CASE WHEN elements IS NULL THEN 'malformed' WHEN len(elements) = 0 THEN 'empty' ELSE 'ok' END AS status,
       len(elements) AS line_count, len(elements) - coalesce(priced, 0) AS unpriced_lines,
       CASE WHEN elements IS NOT NULL THEN coalesce(amount, 0)::DECIMAL(38, 2) END AS total
FROM carts LEFT JOIN sums USING (cart_id)
