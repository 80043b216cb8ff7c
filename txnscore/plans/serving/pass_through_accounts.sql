WITH moves AS (
    SELECT * REPLACE (step::BIGINT AS step)
    FROM txn_history
    WHERE name_orig != name_dest AND amount > 0 AND NOT isnan(amount) AND step IS NOT NULL
),
receipts AS (
    SELECT name_dest AS account_name, step, amount, is_fraud FROM moves WHERE txn_type = 'TRANSFER'
),
payments AS (
    SELECT name_orig AS account_name, step, amount
    FROM moves
    WHERE txn_type IN ('TRANSFER', 'CASH_OUT')
),
-- A receipt opens a turn unless another came in the 24 hours before it, with no payment since.
turns AS (
    SELECT DISTINCT account_name, step AS opened
    FROM receipts r
    WHERE NOT EXISTS (
        FROM receipts e
        WHERE e.account_name = r.account_name AND e.step BETWEEN r.step - 24 AND r.step - 1
            AND NOT EXISTS (
                FROM payments p
                WHERE p.account_name = r.account_name AND p.step BETWEEN e.step AND r.step - 1
            )
    )
),
received AS (
    SELECT r.account_name, opened, sum(amount) AS received, count(*) FILTER (is_fraud = 1) AS frauds
    FROM receipts r ASOF JOIN turns t ON r.account_name = t.account_name AND step >= opened
    GROUP BY ALL
),
forwarded AS (
    SELECT p.account_name, opened, sum(amount) FILTER (step <= opened + 24) AS forwarded
    FROM payments p ASOF JOIN turns t ON p.account_name = t.account_name AND step >= opened
    GROUP BY ALL
)
SELECT
    account_name,
    count(*) AS pass_through_count,
    sum(received) AS received_amount,
    sum(forwarded) AS forwarded_amount,
    sum(frauds)::BIGINT AS frauds_received
FROM received JOIN forwarded USING (account_name, opened)
WHERE abs(forwarded / received - 1) <= 0.05
GROUP BY account_name
