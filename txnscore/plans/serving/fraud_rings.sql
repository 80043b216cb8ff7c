WITH RECURSIVE
frauds AS (
    SELECT * FROM txn_history WHERE is_fraud = 1 AND name_orig IS NOT NULL AND name_dest IS NOT NULL
),
links AS (
    SELECT name_orig AS a, name_dest AS b FROM frauds UNION SELECT name_dest, name_orig FROM frauds
),
reachable AS (
    SELECT a AS account_name, a AS other FROM links
    UNION
    SELECT account_name, b FROM reachable JOIN links ON a = other
)
SELECT
    account_name,
    min(other) AS ring_name,
    count(DISTINCT other) AS ring_accounts,
    count(row_id) AS ring_frauds,
    coalesce(sum(amount) FILTER (NOT isnan(amount)), 0) AS ring_amount
FROM reachable LEFT JOIN frauds ON name_orig = other
GROUP BY account_name
