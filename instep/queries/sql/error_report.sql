SELECT 2 AS section, line_no, line FROM error_lines
