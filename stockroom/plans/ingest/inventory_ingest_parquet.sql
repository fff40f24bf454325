WITH {{typed_reports}},
{{newest_documents}}
SELECT * FROM newest_documents
