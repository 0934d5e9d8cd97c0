SELECT row_key, line_id, file_name FROM survivors
