SELECT line_id, row_key FROM delivered_data
