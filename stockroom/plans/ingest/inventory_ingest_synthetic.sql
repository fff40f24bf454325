WITH {{synthetic_feed}},
{{cleansing}},
{{newest_documents}}
SELECT * FROM newest_documents
