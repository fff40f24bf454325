-- One row per offered object and declared path, with the type found there.
declared (path, expected, required) AS (
    VALUES ('_id', 'string', true), ('inventory_id', 'string', true), ('product_id', 'string', true),
           ('warehouse_id', 'string', true), ('stock', 'object', true), ('stock.available', 'int', true),
           ('stock.reserved', 'int', true), ('stock.damaged', 'int', true),
           ('stock.reorder_level', 'int', true), ('last_updated', 'string', true),
           ('batch_number', 'string', false), ('pipeline_loaded_at', 'date', false)
),
offered AS (
    SELECT * FROM (SELECT doc_no, CASE WHEN json_valid(doc) THEN doc END AS doc FROM incoming_docs)
    WHERE json_type(doc) = 'OBJECT'
),
offered_fields AS (
    SELECT doc_no, path, expected, required,
           CASE WHEN json_type(doc, '$._id') = 'VARCHAR' THEN doc ->> '$._id' END AS document_id,
           json_extract(doc, '$.' || path) AS found,
           CASE json_type(doc, '$.' || path)
               WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'bool' WHEN 'VARCHAR' THEN 'string'
               WHEN 'ARRAY' THEN 'array' WHEN 'DOUBLE' THEN 'double'
               WHEN 'OBJECT' THEN CASE
                   WHEN json_keys(found) = ['$date']
                    AND regexp_full_match(found ->> '$."$date"', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|\+00:00)')
                    AND try_cast(found ->> '$."$date"' AS TIMESTAMP) IS NOT NULL
                   THEN 'date' ELSE 'object' END
               ELSE CASE WHEN try_cast(found::VARCHAR AS INTEGER) IS NOT NULL THEN 'int'
                         WHEN found IS NOT NULL THEN 'long' END
           END AS actual
    FROM offered, declared
    WHERE path NOT LIKE 'stock.%' OR json_type(doc, '$.stock') = 'OBJECT'
)
