WITH RECURSIVE
moves AS (SELECT * FROM txn_history WHERE step IS NOT NULL AND name_dest IS NOT NULL),
reached AS (
    SELECT name_dest AS account_name, step FROM moves WHERE is_fraud = 1
    UNION
    SELECT name_dest, moves.step
    FROM reached JOIN moves ON name_orig = account_name AND reached.step <= moves.step
    WHERE txn_type = 'TRANSFER'
)
SELECT
    account_name,
    min(step) AS first_step,
    (SELECT count(*) FROM moves WHERE name_dest = account_name AND is_fraud = 1) AS direct_frauds
FROM reached
GROUP BY account_name
