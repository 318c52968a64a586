SELECT report_path, line_no, iteration_id, file_name, offset_secs, should_be_id, came_out_id
FROM mistake_lines
