{{feed_reports}},
load_documents AS (
    SELECT {{document_columns}}, load_no FROM reports
    QUALIFY row_number() OVER (PARTITION BY inventory_id, load_no ORDER BY {{newest_first}}) = 1
)
