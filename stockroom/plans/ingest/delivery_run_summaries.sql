WITH {{delivered_cells}},
raw_feed AS (SELECT * FROM delivered_rows),
{{cleansing}},
counts AS (SELECT file_id, {{record_counts}} FROM cleansed GROUP BY file_id)
SELECT file_id, coalesce(lower(source_format), 'csv') AS format,
       CASE WHEN is_complete THEN 'ok' WHEN lines IS NOT NULL THEN 'missing_columns'
            ELSE 'not_read' END AS status,
       CASE WHEN status = 'ok' THEN coalesce(input_records, 0) END AS input_records,
       CASE WHEN status = 'ok' THEN coalesce(invalid_records, 0) END AS invalid_records,
       CASE WHEN status = 'ok' THEN coalesce(valid_records, 0) END AS valid_records,
       CASE WHEN status = 'ok' THEN coalesce(superseded_records, 0) END AS superseded_records
FROM feed_files
LEFT JOIN (SELECT file_id, lines FROM readable_files) USING (file_id)
LEFT JOIN (SELECT file_id, true AS is_complete FROM complete_files) USING (file_id)
LEFT JOIN counts USING (file_id)
