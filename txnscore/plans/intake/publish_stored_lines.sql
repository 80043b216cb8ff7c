SELECT file_name, line_text, published FROM ({{checked_lines}})
