WITH {{offered_fields}}
SELECT doc_no, path, try_cast(found::VARCHAR AS DOUBLE) AS value, document_id
FROM offered_fields
WHERE expected = 'int' AND actual IN ('int', 'long', 'double') AND value < 0
