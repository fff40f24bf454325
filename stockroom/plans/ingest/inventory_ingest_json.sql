WITH {{delivered_cells}},
raw_feed AS (SELECT * FROM delivered_rows WHERE format = 'json'),
{{cleansing}},
{{newest_documents}}
SELECT * FROM newest_documents
