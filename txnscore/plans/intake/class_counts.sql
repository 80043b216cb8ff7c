SELECT
    count(*) FILTER (is_fraud = 0) AS legit_rows,
    count(*) FILTER (is_fraud = 1) AS fraud_rows,
    count(*) FILTER (is_fraud IS NULL OR is_fraud NOT IN (0, 1)) AS other_rows,
    CASE WHEN fraud_rows > 0 AND legit_rows > 0 THEN fraud_rows / legit_rows END AS sampling_ratio,
    count(*) FILTER (is_fraud = 0 AND complete) AS usable_legit_rows,
    count(*) FILTER (is_fraud = 1 AND complete) AS usable_fraud_rows
FROM ({{history}})
