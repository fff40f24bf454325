WITH {{exported_products}}
SELECT entry.key AS field,
       CASE WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN entry.type = 'VARCHAR' THEN 'string' ELSE lower(entry.type) END AS json_type,
       count(*) AS documents, count(*) / (SELECT count(*) FROM exported_objects) AS share,
       min(export_no) AS first_export_no
FROM exported_objects, json_each(doc) AS entry
GROUP BY 1, 2
