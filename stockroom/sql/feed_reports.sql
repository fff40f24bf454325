raw_feed AS (SELECT * FROM inventory_feed),
{{cleansing}}
