WITH {{delivered_cells}},
raw_feed AS (SELECT * FROM delivered_rows),
{{cleansing}}
SELECT {{document_columns}}, file_id, count(DISTINCT file_id) OVER (PARTITION BY inventory_id) AS files
FROM reports
QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY {{newest_first}}, file_id) = 1
