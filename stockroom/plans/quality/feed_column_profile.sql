WITH cells AS (
    SELECT load_no, column_name, text,
           count(text) OVER (PARTITION BY load_no, column_name, text) AS frequency
    FROM inventory_feed UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (load_no))))
)
SELECT load_no, column_name,
       count(*) AS row_count,
       count(*) - count(text) AS null_count,
       count(*) FILTER (trim(text, ' ') = '') AS blank_count,
       count(*) FILTER (trim(text, ' ') <> '' AND (text LIKE ' %' OR text LIKE '% ')) AS padded_count,
       count(DISTINCT text) AS distinct_count,
       max(length(text))::INTEGER AS max_length,
       first(text ORDER BY frequency DESC, text) AS top_value,
       max(frequency) AS top_count
FROM cells
GROUP BY ALL
