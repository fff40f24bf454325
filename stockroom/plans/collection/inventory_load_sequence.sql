WITH {{load_documents}},
{{stored_documents}}
SELECT * RENAME (load_no AS last_load), count(*) OVER (PARTITION BY _id) AS loads
FROM load_documents
QUALIFY load_no = max(load_no) OVER (PARTITION BY _id)
UNION ALL
SELECT * EXCLUDE (loaded_at), NULL, 0 FROM stored_documents ANTI JOIN load_documents USING (_id)
