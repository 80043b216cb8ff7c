-- Every stored line, and whether it is exactly one JSON object.
SELECT
    file_name,
    line_text,
    regexp_matches(line_text, '^[ \t\r\n]*\{')
    AND json_valid(line_text)
    AND NOT regexp_matches(regexp_replace(line_text, '"([^"\\]|\\.)*"', '""', 'g'), ',\s*[}\]]')
        AS published
FROM stored_lines
