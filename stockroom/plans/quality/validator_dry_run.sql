WITH {{offered_fields}},
inventory_faults AS (
    SELECT doc_no AS row_no, path,
           unnest([CASE WHEN required AND actual IS NULL THEN 'required' END,
                   CASE WHEN actual <> expected THEN 'bsonType' END,
                   CASE WHEN expected = 'int' AND actual IN ('int', 'long', 'double')
                         AND try_cast(found::VARCHAR AS DOUBLE) < 0 THEN 'minimum' END]) AS keyword
    FROM offered_fields
    UNION ALL
    SELECT doc_no, '$', 'bsonType' FROM incoming_docs ANTI JOIN offered USING (doc_no)
),
exported AS (
    SELECT * FROM (SELECT export_no, CASE WHEN json_valid(doc) THEN doc END AS doc FROM product_exports)
    WHERE json_type(doc) = 'OBJECT'
),
product_rules (path, types, required, minimum) AS (
    VALUES ('_id', NULL, true, NULL), ('name', ['VARCHAR'], true, NULL), ('image_url', ['VARCHAR'], false, NULL),
           ('price', ['INT', 'BIGINT', 'UBIGINT', 'DOUBLE'], true, 200), ('sizes', ['ARRAY'], false, NULL),
           ('care', ['OBJECT'], false, NULL), ('care.iron', ['BOOLEAN'], true, NULL), ('care.wash_c', ['INT'], true, 40)
),
product_fields AS (
    SELECT *, json_type(doc, '$.' || path) AS stored, json_extract(doc, '$.' || path)::VARCHAR AS found,
           CASE WHEN stored LIKE '%BIGINT' AND try_cast(found AS INTEGER) IS NOT NULL THEN 'INT' ELSE stored END AS type
    FROM exported, product_rules
    WHERE path NOT LIKE 'care.%' OR json_type(doc, '$.care') = 'OBJECT'
),
product_faults AS (
    SELECT export_no AS row_no, path,
           unnest([CASE WHEN required AND type IS NULL THEN 'required' END,
                   CASE WHEN NOT list_contains(types, type) THEN 'bsonType' END,
                   CASE WHEN stored IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND try_cast(found AS DOUBLE) < minimum
                        THEN 'minimum' END]) AS keyword
    FROM product_fields
    UNION ALL
    SELECT export_no, 'sizes.' || place, 'enum'
    FROM (SELECT *, unnest(range(json_array_length(doc, '$.sizes')::BIGINT)) AS place FROM exported)
    WHERE coalesce(json_extract(doc, '$.sizes[' || place || ']')::VARCHAR, '') NOT IN ('"S"', '"M"', '"L"', '"XL"')
    UNION ALL
    SELECT export_no, '$', 'bsonType' FROM product_exports ANTI JOIN exported USING (export_no)
)
SELECT 'inventory' AS collection, * FROM inventory_faults WHERE keyword IS NOT NULL
UNION ALL
SELECT 'products', * FROM product_faults WHERE keyword IS NOT NULL
