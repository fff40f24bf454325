WITH {{stored_lines}}
SELECT cart_id, count(*) AS line_count, count(*) - count(_id) AS unlisted_lines,
       count(*) FILTER (products.price > line.price) AS dearer_lines,
       count(*) FILTER (products.price < line.price) AS cheaper_lines,
       coalesce(sum(line.price) FILTER (products.price IS NOT NULL), 0)::DECIMAL(38, 2) AS stored_total,
       coalesce(sum(products.price) FILTER (line.price IS NOT NULL), 0)::DECIMAL(38, 2) AS current_total
FROM stored_lines AS line LEFT JOIN products ON _id = product_id
GROUP BY cart_id
