-- The scanners' delivery is spelled out as text, so that the usual cleansing applies.
raw_feed AS (
    SELECT * REPLACE (
        available_stock::VARCHAR AS available_stock,
        try_cast(trunc(reserved_stock) AS BIGINT)::VARCHAR AS reserved_stock,
        damaged_stock::VARCHAR AS damaged_stock,
        reorder_level::VARCHAR AS reorder_level,
        make_timestamp(epoch_us(last_updated))::VARCHAR AS last_updated)
    FROM inventory_typed
),
{{cleansing}}
