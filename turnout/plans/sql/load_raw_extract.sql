SELECT * EXCLUDE (file_id, line_no) FROM ${loadable_lines}
