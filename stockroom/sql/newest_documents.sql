-- From reports: each record's document, flat.
newest_documents AS (
    SELECT {{document_columns}}, TIMESTAMP '2026-03-30' AS loaded_at FROM reports
    QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY {{newest_first}}) = 1
)
