WITH {{feed_reports}},
{{newest_documents}},
{{stored_documents}}
SELECT count(*) AS sent,
       count(*) - count(old._id) AS inserted,
       count(old._id) FILTER (old IS DISTINCT FROM new) AS modified,
       sent - inserted - modified AS unchanged,
       inserted + modified AS written,
       count(*) FILTER (new.batch_number IS NULL) AS without_batch_number
FROM newest_documents AS new LEFT JOIN stored_documents AS old USING (_id)
