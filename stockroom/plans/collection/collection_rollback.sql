WITH {{load_documents}},
{{stored_documents}},
withdrawn AS (SELECT max(load_no) AS load_no FROM inventory_feed),
remaining AS (
    SELECT * FROM (
        SELECT * FROM load_documents ANTI JOIN withdrawn USING (load_no)
        UNION ALL
        SELECT * EXCLUDE (loaded_at), NULL FROM stored_documents)
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY load_no DESC NULLS LAST) = 1
)
SELECT affected._id, CASE WHEN remaining._id IS NULL THEN 'delete' ELSE 'restore' END AS action,
       remaining.load_no AS from_load, remaining.* EXCLUDE (_id, load_no)
FROM (SELECT _id FROM load_documents SEMI JOIN withdrawn USING (load_no)) AS affected
LEFT JOIN remaining ON remaining._id = affected._id
