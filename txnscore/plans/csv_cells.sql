-- One row per cell of every header and record, with enclosing quotes removed.
SELECT
    file_name,
    line_no,
    (position - 1)::INTEGER AS column_pos,
    nullif(regexp_replace(cell, '^"(.*)"$', '\1'), '') AS cell
FROM
    history_csv,
    unnest(regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1))
        WITH ORDINALITY AS cells(cell, position)
WHERE replace(line_text, ' ', '') <> ''
