WITH {{feed_reports}},
{{newest_documents}},
{{stored_documents}}
SELECT *, CASE WHEN _id IN (SELECT _id FROM stored_documents) THEN 'replaced' ELSE 'inserted' END AS action
FROM newest_documents
UNION ALL
SELECT *, 'kept' FROM stored_documents ANTI JOIN newest_documents USING (_id)
