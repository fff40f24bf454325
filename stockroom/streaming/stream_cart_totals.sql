WITH {{distinct_adds}}
SELECT cart_id, count(*) AS line_count, coalesce(sum(price), 0)::DECIMAL(38, 2) AS total,
       max(added_at) AS last_added_at
FROM adds JOIN products ON _id = product_id
GROUP BY cart_id
