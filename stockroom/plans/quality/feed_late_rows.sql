WITH {{feed_reports}},
marked AS (
    SELECT load_no, inventory_id, updated_at,
           max(updated_at) OVER (PARTITION BY inventory_id ORDER BY load_no
                                 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark,
           coalesce(updated_at < mark, false) AS is_late
    FROM reports
)
SELECT load_no, count(*) AS valid_rows, count(*) FILTER (is_late) AS late_rows,
       count(DISTINCT inventory_id) AS records,
       records - count(DISTINCT inventory_id) FILTER (NOT is_late) AS regressed_records,
       max(epoch_us(mark) - epoch_us(updated_at)) FILTER (is_late) // 1000000 AS max_lag_seconds
FROM marked
GROUP BY load_no
