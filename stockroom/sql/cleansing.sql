-- From raw_feed, whose columns are text: cleansed (every row) and reports (the valid ones).
numerals AS (
    SELECT *,
           trim(last_updated, ' ') AS time_text,
           list_transform(
               [available_stock, reserved_stock, damaged_stock, reorder_level],
               lambda text: CASE WHEN regexp_full_match(text, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*')
                   THEN try_cast(regexp_replace(text, '^\s*([+-]?)(\d*)(?s).*', '\10\2') AS INTEGER) END
           ) AS wholes
    FROM raw_feed
),
cleansed AS (
    SELECT * EXCLUDE (time_text) REPLACE (
               trim(inventory_id, ' ') AS inventory_id,
               trim(product_id, ' ') AS product_id,
               trim(warehouse_id, ' ') AS warehouse_id,
               greatest(coalesce(wholes[1], 0), 0) AS available_stock,
               greatest(coalesce(wholes[2], 0), 0) AS reserved_stock,
               greatest(coalesce(wholes[3], 0), 0) AS damaged_stock,
               greatest(coalesce(wholes[4], 25), 0) AS reorder_level,
               trim(batch_number, ' ') AS batch_number),
           numerals AS raw,
           CASE WHEN time_text LIKE '0000%' THEN NULL
                WHEN regexp_full_match(time_text, '\d{4}(-\d\d)?')
                    THEN try_cast((time_text || '-01-01')[:10] AS TIMESTAMP)
                WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?Z?)?)?')
                    THEN try_cast(time_text AS TIMESTAMP)
                WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?[+-]\d\d:\d\d')
                    THEN make_timestamp(epoch_us(try_cast(time_text AS TIMESTAMPTZ)))
           END AS updated_at,
           coalesce(trim(inventory_id, ' '), '') = '' AS blank_inventory_id,
           coalesce(trim(product_id, ' '), '') = '' AS blank_product_id,
           coalesce(trim(warehouse_id, ' '), '') = '' AS blank_warehouse_id,
           blank_inventory_id OR blank_product_id OR blank_warehouse_id AS blank_id,
           NOT blank_id AND updated_at IS NOT NULL AS is_valid
    FROM numerals
),
reports AS (SELECT * FROM cleansed WHERE is_valid)
