WITH exported AS (
    SELECT * FROM (SELECT export_no, CASE WHEN json_valid(doc) THEN doc END AS doc FROM product_exports)
    WHERE json_type(doc) = 'OBJECT'
),
products_seen AS (
    SELECT *, json_keys(doc) AS names, json_type(doc, '$._id') AS id_type,
           CASE WHEN json_type(doc, '$.price') = 'DOUBLE' THEN json_extract(doc, '$.price')::VARCHAR END AS price,
           json_extract(doc, '$.sizes[*]')::VARCHAR[] AS sizes,
           [json_extract(doc, '$.image_url')::VARCHAR LIKE '"_%"',
            json_extract(doc, '$.image')::VARCHAR LIKE '"_%"'] AS has_image
    FROM exported
)
SELECT export_no, '$' AS path, 'bsonType' AS keyword FROM product_exports ANTI JOIN exported USING (export_no)
UNION ALL
SELECT export_no, '$', 'anyOf' FROM products_seen WHERE NOT list_contains(has_image, true)
UNION ALL
SELECT export_no, '$', 'dependencies' FROM products_seen WHERE 'price' IN names AND 'name' NOT IN names
UNION ALL
SELECT DISTINCT export_no, name, 'not' FROM (SELECT export_no, unnest(names) AS name FROM products_seen)
WHERE regexp_matches(name, '[A-Z]')
UNION ALL
SELECT export_no, '_id', 'oneOf' FROM products_seen
WHERE id_type IN ('NULL', 'BOOLEAN', 'ARRAY') OR id_type = 'OBJECT' AND '$oid' NOT IN json_keys(doc, '$._id')
UNION ALL
SELECT export_no, 'price', 'multipleOf' FROM products_seen
WHERE coalesce(try_cast(price AS DECIMAL(38, 18)) % 0.01 <> 0, price::DOUBLE % 0.01::DOUBLE <> 0)
UNION ALL
SELECT export_no, 'sizes', 'uniqueItems' FROM products_seen WHERE list_unique(sizes) < len(sizes)
