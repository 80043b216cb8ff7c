WITH cells AS ({{csv_cells}})
SELECT
    file_name,
    header.cell AS column_name,
    column_pos,
    CASE
        WHEN bool_and(is_whole AND try_cast(filled.cell AS INTEGER) IS NOT NULL) THEN 'int'
        WHEN bool_and(is_whole AND try_cast(filled.cell AS BIGINT) IS NOT NULL) THEN 'bigint'
        WHEN bool_and(is_decimal AND try_cast(filled.cell AS DOUBLE) IS NOT NULL) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(filled.cell) AS filled_count
FROM (SELECT * FROM cells WHERE line_no = 1) AS header
LEFT JOIN (
    SELECT
        *,
        regexp_full_match(cell, '[+-]?\d+') AS is_whole,
        regexp_full_match(cell, '[-+.0-9eE]+|NaN') AS is_decimal
    FROM cells
    WHERE line_no > 1 AND cell IS NOT NULL
) AS filled USING (file_name, column_pos)
GROUP BY ALL
