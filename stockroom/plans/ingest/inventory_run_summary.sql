WITH runs AS (
    (WITH {{feed_reports}}
     SELECT 'inventory_feed' AS source_uri, '' AS schema_errors, {{record_counts}} FROM cleansed)
    UNION ALL
    (WITH {{typed_reports}}
     SELECT 'inventory_typed', 'type_mismatch:last_updated:expected=string:actual=timestamp',
            {{record_counts}}
     FROM cleansed)
)
SELECT source_uri, 'parquet' AS source_format, TIMESTAMP '2026-03-30' AS run_at,
       schema_errors = '' AS schema_valid, * EXCLUDE (source_uri), false AS mongo_loaded
FROM runs
