WITH {{feed_reports}},
{{newest_documents}},
{{stored_documents}},
judged AS (
    SELECT stored_documents.*,
           (4 - list_count([inventory_id, product_id, warehouse_id, last_updated])
            + CASE WHEN stock IS NULL THEN 1
                   ELSE len(list_filter([available, reserved, damaged, reorder_level], lambda n: coalesce(n, -1) < 0)) END
           )::INTEGER AS violations,
           CASE WHEN violations = 0 THEN 'kept'
                WHEN product_id || warehouse_id || last_updated IS NOT NULL THEN 'mended'
                WHEN _id IN (SELECT _id FROM newest_documents) THEN 'reloaded'
                ELSE 'set_aside' END AS action
    FROM stored_documents JOIN (SELECT _id, stock FROM inventory_store) USING (_id)
)
SELECT * EXCLUDE (violations), violations FROM judged WHERE action IN ('kept', 'set_aside')
UNION ALL
SELECT * EXCLUDE (violations) REPLACE (
           coalesce(inventory_id, _id) AS inventory_id,
           greatest(coalesce(available, 0), 0) AS available,
           greatest(coalesce(reserved, 0), 0) AS reserved,
           greatest(coalesce(damaged, 0), 0) AS damaged,
           greatest(coalesce(reorder_level, 25), 0) AS reorder_level),
       violations
FROM judged WHERE action = 'mended'
UNION ALL
SELECT newest_documents.*, action, violations FROM newest_documents JOIN judged USING (_id) WHERE action = 'reloaded'
