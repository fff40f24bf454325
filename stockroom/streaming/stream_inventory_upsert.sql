WITH {{feed_reports}}
SELECT {{document_columns}}, count(*) OVER (PARTITION BY inventory_id) AS reports
FROM reports
QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY {{newest_first}}) = 1
