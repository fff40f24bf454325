WITH {{feed_reports}},
quantities AS (
    SELECT load_no,
           unnest(['available_stock', 'reserved_stock', 'damaged_stock', 'reorder_level']) AS column_name,
           unnest([raw.available_stock, raw.reserved_stock, raw.damaged_stock, raw.reorder_level]) AS text,
           unnest(wholes) AS whole
    FROM reports
),
repairs AS (
    SELECT load_no, column_name,
           CASE WHEN text IS NULL OR regexp_full_match(text, '\s*') THEN 'missing'
                WHEN NOT regexp_full_match(text, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*') THEN 'unreadable'
                WHEN whole IS NULL THEN 'out_of_range'
                WHEN whole < 0 THEN 'clamped'
                WHEN regexp_matches(text, '\.\d*[1-9]') THEN 'truncated'
                ELSE 'intact' END AS repair
    FROM quantities
)
SELECT load_no, column_name,
       count(*) FILTER (repair = 'missing') AS missing,
       count(*) FILTER (repair = 'unreadable') AS unreadable,
       count(*) FILTER (repair = 'out_of_range') AS out_of_range,
       count(*) FILTER (repair = 'clamped') AS clamped,
       count(*) FILTER (repair = 'truncated') AS truncated,
       count(*) FILTER (repair = 'intact') AS intact
FROM repairs
GROUP BY ALL
