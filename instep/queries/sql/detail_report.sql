SELECT 1 AS section, line_no, line FROM detail_lines
