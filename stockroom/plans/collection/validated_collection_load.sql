WITH {{offered_fields}},
{{stored_documents}},
refused AS (
    SELECT doc_no FROM offered_fields
    WHERE (required AND actual IS NULL) OR actual <> expected
       OR (expected = 'int' AND try_cast(found::VARCHAR AS INTEGER) < 0)
),
sound AS MATERIALIZED (SELECT * FROM offered ANTI JOIN refused USING (doc_no)),
winners AS (
    SELECT doc ->> '$._id' AS _id, doc ->> '$.inventory_id' AS inventory_id,
           doc ->> '$.product_id' AS product_id, doc ->> '$.warehouse_id' AS warehouse_id,
           (doc ->> '$.stock.available')::INTEGER AS available, (doc ->> '$.stock.reserved')::INTEGER AS reserved,
           (doc ->> '$.stock.damaged')::INTEGER AS damaged, (doc ->> '$.stock.reorder_level')::INTEGER AS reorder_level,
           doc ->> '$.last_updated' AS last_updated, doc ->> '$.batch_number' AS batch_number,
           (doc ->> '$.pipeline_loaded_at."$date"')::TIMESTAMP AS loaded_at, doc_no
    FROM sound
    QUALIFY doc_no = max(doc_no) OVER (PARTITION BY _id)
)
SELECT * FROM winners
UNION ALL
SELECT *, NULL FROM stored_documents ANTI JOIN winners USING (_id)
