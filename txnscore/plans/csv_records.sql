-- Every CSV record, bound by its own file's header.
WITH cells AS ({{csv_cells}}),
headers AS (SELECT file_name, column_pos, cell AS name FROM cells WHERE line_no = 1),
typed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(cell, '[+-]?\d+') THEN try_cast(cell AS INTEGER) END AS whole,
        CASE WHEN regexp_full_match(cell, '[-+.0-9eE]+|NaN') THEN try_cast(cell AS DOUBLE) END
            AS number
    FROM cells LEFT JOIN headers USING (file_name, column_pos)
    WHERE line_no > 1
)
SELECT
    file_name,
    line_no,
    max(whole) FILTER (name = 'step') AS step,
    max(cell) FILTER (name = 'type') AS txn_type,
    max(number) FILTER (name = 'amount') AS amount,
    max(cell) FILTER (name = 'nameOrig') AS name_orig,
    max(number) FILTER (name = 'oldbalanceOrg') AS old_balance_orig,
    max(number) FILTER (name = 'newbalanceOrig') AS new_balance_orig,
    max(cell) FILTER (name = 'nameDest') AS name_dest,
    max(number) FILTER (name = 'oldbalanceDest') AS old_balance_dest,
    max(number) FILTER (name = 'newbalanceDest') AS new_balance_dest,
    max(whole) FILTER (name = 'isFlaggedFraud') AS is_flagged_fraud,
    max(whole) FILTER (name = 'isFraud') AS is_fraud,
    count(*) <> (SELECT count(*) FROM headers WHERE headers.file_name = typed.file_name)
    OR count(cell) FILTER (name IN ('step', 'isFraud', 'isFlaggedFraud') AND whole IS NULL) > 0
    OR count(cell) FILTER ((name = 'amount' OR name LIKE '___balance%') AND number IS NULL) > 0
        AS damaged
FROM typed
GROUP BY file_name, line_no
