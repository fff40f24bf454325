WITH {{feed_reports}}
SELECT inventory_id, updated_at, count(*) AS variants,
       min(available_stock) AS min_available, max(available_stock) AS max_available,
       updated_at = max(updated_at) OVER (PARTITION BY inventory_id) AS is_newest
FROM (SELECT DISTINCT {{report_columns}} FROM reports)
GROUP BY inventory_id, updated_at
QUALIFY variants > 1
