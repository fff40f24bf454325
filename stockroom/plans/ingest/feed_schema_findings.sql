WITH {{delivered_cells}},
column_types AS (
    SELECT file_id, name,
           CASE WHEN bool_and(type LIKE '%BIGINT') FILTER (type <> 'NULL') THEN 'bigint'
                WHEN bool_and(type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) FILTER (type <> 'NULL') THEN 'double'
                WHEN bool_and(type = 'BOOLEAN') FILTER (type <> 'NULL') THEN 'boolean'
                ELSE 'string' END AS actual
    FROM file_columns GROUP BY ALL
)
SELECT file_id, position::INTEGER AS position,
       CASE WHEN actual IS NULL THEN 'missing_column:' || name
            ELSE 'type_mismatch:' || name || ':expected=string:actual=' || actual END AS finding
FROM (SELECT file_id, name, position FROM readable_files, feed_columns)
LEFT JOIN column_types USING (file_id, name)
WHERE actual IS NULL OR (actual <> 'string' AND position NOT BETWEEN 4 AND 7)
