SELECT (row_number() OVER ())::VARCHAR AS row_no, * FROM occurrences
