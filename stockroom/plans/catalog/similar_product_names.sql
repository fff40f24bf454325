WITH words AS (
    SELECT *, count(*) OVER (PARTITION BY _id) AS size
    FROM (SELECT DISTINCT _id, unnest(regexp_split_to_array(lower(name), '[\s\v]+')) AS word FROM products)
    WHERE word <> ''
)
SELECT a._id AS product_a, b._id AS product_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM words AS a JOIN words AS b ON a.word = b.word AND a._id < b._id
GROUP BY a._id, b._id, a.size, b.size
HAVING count(*) * 5 >= (a.size + b.size - count(*)) * 4
