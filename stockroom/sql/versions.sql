{{feed_reports}},
versions AS (
    SELECT {{report_columns}} FROM reports
    QUALIFY row_number() OVER (PARTITION BY inventory_id, updated_at ORDER BY {{newest_first}}) = 1
)
