exported_objects AS (
    SELECT * FROM (SELECT export_no, CASE WHEN json_valid(doc) THEN doc END AS doc FROM product_exports)
    WHERE json_type(doc) = 'OBJECT'
),
exported_products AS (
    SELECT export_no,
           CASE WHEN json_type(doc, '$._id') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN doc ->> '$._id'
                WHEN json_type(doc, '$._id."$oid"') = 'VARCHAR' THEN doc ->> '$._id."$oid"' END AS product_id,
           CASE WHEN json_type(doc, '$.name') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN doc ->> '$.name' END AS name,
           CASE WHEN json_type(doc, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                  OR regexp_full_match(doc ->> '$.price', '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*')
                THEN try_cast(doc ->> '$.price' AS DECIMAL(18, 2)) END AS price,
           CASE WHEN json_type(doc, '$.image_url') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
                THEN doc ->> '$.image_url' END AS image_url
    FROM exported_objects
    WHERE product_id IS NOT NULL
)
