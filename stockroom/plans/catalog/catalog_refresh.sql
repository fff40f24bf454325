WITH {{exported_products}},
newest AS (SELECT * FROM exported_products QUALIFY export_no = max(export_no) OVER (PARTITION BY product_id))
SELECT product_id, newest.name, newest.price, newest.image_url,
       CASE WHEN _id IS NULL THEN 'inserted'
            WHEN (newest.name, newest.price, newest.image_url)
                 IS DISTINCT FROM (products.name, products.price, products.image_url) THEN 'modified'
            ELSE 'unchanged' END AS action,
       products.price AS old_price
FROM newest LEFT JOIN products ON _id = product_id
UNION ALL
SELECT _id, name, price, image_url, 'kept', price FROM products ANTI JOIN newest ON _id = product_id
