-- Every historical transaction with its features.
WITH transactions AS (SELECT * FROM txn_history)
SELECT *, complete AND coalesce(is_fraud IN (0, 1), false) AS usable
FROM ({{derived_columns}})
