WITH {{offered_fields}}
SELECT doc_no, path, 'missing' AS problem, document_id FROM offered_fields WHERE required AND actual IS NULL
UNION ALL
SELECT doc_no, '$', 'not_an_object', NULL FROM incoming_docs ANTI JOIN offered USING (doc_no)
