count(*) AS input_records,
count(*) FILTER (NOT is_valid) AS invalid_records,
count(DISTINCT inventory_id) FILTER (is_valid) AS valid_records,
input_records - invalid_records - valid_records AS superseded_records
