SELECT line_id, file_name, line_kind, raw_line FROM delivered_lines WHERE line_kind <> 'data'
