WITH {{offered_fields}}
SELECT doc_no, path, expected, actual FROM offered_fields WHERE actual <> expected
