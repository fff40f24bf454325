-- The delivered files taken apart: file_columns has the names that each file uses, and
-- delivered_rows the raw rows of the files that have all feed columns in some case.
feed_columns AS (
    SELECT unnest(names) AS name, generate_subscripts(names, 1) AS position
    FROM (SELECT ['inventory_id', 'product_id', 'warehouse_id', 'available_stock', 'reserved_stock',
                  'damaged_stock', 'reorder_level', 'last_updated', 'batch_number'] AS names)
),
readable_files AS (
    SELECT file_id, coalesce(lower(source_format), 'csv') AS format,
           list_filter(regexp_split_to_array(body, '\r?\n'), lambda line: regexp_matches(line, '\S')) AS lines
    FROM feed_files
    WHERE body IS NOT NULL AND format IN ('csv', 'json')
),
file_lines AS (
    SELECT file_id, format, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM readable_files
),
csv_cells AS (
    SELECT file_id, line_no, place,
           CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END AS cell
    FROM (SELECT file_id, line_no, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place
          FROM (SELECT *, regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS cells
                FROM file_lines WHERE format = 'csv'))
),
json_cells AS (
    SELECT file_id, line_no, name, json_type(line, '$."' || name || '"') AS type,
           line ->> ('$."' || name || '"') AS cell
    FROM (SELECT *, unnest(json_keys(line)) AS name
          FROM (SELECT * REPLACE (CASE WHEN json_valid(line) THEN line END AS line)
                FROM file_lines WHERE format = 'json'))
),
file_columns AS (
    SELECT file_id, cell AS name, 'VARCHAR' AS type FROM csv_cells WHERE line_no = 1
    UNION SELECT file_id, name, type FROM json_cells
),
complete_files AS (
    SELECT file_id FROM file_columns WHERE lower(name) IN (SELECT name FROM feed_columns)
    GROUP BY file_id HAVING count(DISTINCT lower(name)) = 9
),
named_cells AS (
    SELECT file_id, body.line_no, lower(header.cell) AS name, nullif(body.cell, '') AS cell
    FROM csv_cells AS body JOIN (SELECT * FROM csv_cells WHERE line_no = 1) AS header USING (file_id, place)
    UNION ALL
    SELECT file_id, line_no, lower(name), cell FROM json_cells
),
delivered_rows AS (
    SELECT file_id, format,
           max(cell) FILTER (name = 'inventory_id') AS inventory_id,
           max(cell) FILTER (name = 'product_id') AS product_id,
           max(cell) FILTER (name = 'warehouse_id') AS warehouse_id,
           max(cell) FILTER (name = 'available_stock') AS available_stock,
           max(cell) FILTER (name = 'reserved_stock') AS reserved_stock,
           max(cell) FILTER (name = 'damaged_stock') AS damaged_stock,
           max(cell) FILTER (name = 'reorder_level') AS reorder_level,
           max(cell) FILTER (name = 'last_updated') AS last_updated,
           max(cell) FILTER (name = 'batch_number') AS batch_number
    FROM file_lines JOIN complete_files USING (file_id) LEFT JOIN named_cells USING (file_id, line_no)
    WHERE format = 'json' OR line_no > 1
    GROUP BY file_id, format, line_no
)
