WITH {{load_documents}},
{{stored_documents}},
writes AS (
    SELECT _id, load_no,
           [inventory_id, product_id, warehouse_id, available::VARCHAR, reserved::VARCHAR, damaged::VARCHAR,
            reorder_level::VARCHAR, last_updated, batch_number] AS state,
           lag(state) OVER (PARTITION BY _id ORDER BY load_no NULLS FIRST) AS earlier
    FROM (SELECT * FROM load_documents UNION ALL SELECT * EXCLUDE (loaded_at), NULL FROM stored_documents)
)
SELECT load_no,
       count(_id) FILTER (earlier IS NULL) AS inserted,
       count(earlier) FILTER (earlier IS DISTINCT FROM state) AS changed,
       count(earlier) FILTER (earlier IS NOT DISTINCT FROM state) AS restamped,
       count(_id) AS written,
       ((SELECT count(*) FROM inventory_store) + sum(inserted) OVER (ORDER BY load_no))::BIGINT AS collection_size
FROM (SELECT DISTINCT load_no FROM inventory_feed) LEFT JOIN writes USING (load_no)
GROUP BY load_no
