WITH {{feed_reports}}
SELECT coalesce(warehouse_id, '') AS warehouse_id,
       count(*) FILTER (is_valid) AS accepted_rows, count(*) FILTER (NOT is_valid) AS rejected_rows,
       count(*) FILTER (blank_id) AS blank_id_rows, count(*) FILTER (updated_at IS NULL) AS bad_timestamp_rows,
       max(updated_at) FILTER (is_valid) AS newest_report
FROM cleansed
GROUP BY 1
