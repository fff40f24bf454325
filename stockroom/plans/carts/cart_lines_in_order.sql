WITH {{stored_lines}}
SELECT * FROM stored_lines
