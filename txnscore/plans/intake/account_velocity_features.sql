WITH sides AS (
    SELECT
        row_id,
        step,
        if(isnan(amount), NULL, amount) AS amount,
        unnest(['sender', 'receiver']) AS side,
        unnest([name_orig, name_dest]) AS account
    FROM txn_history
),
activity AS (
    SELECT own.row_id, own.side, count(past.row_id) AS n, coalesce(sum(past.amount), 0) AS total
    FROM sides AS own
    LEFT JOIN sides AS past
        ON past.side = own.side
        AND past.account = own.account
        AND own.step::BIGINT - past.step BETWEEN 1 AND 24
    WHERE own.step IS NOT NULL AND own.account IS NOT NULL
    GROUP BY ALL
)
SELECT
    row_id,
    max(n) FILTER (side = 'sender') AS sender_count,
    max(total) FILTER (side = 'sender') AS sender_amount,
    max(n) FILTER (side = 'receiver') AS receiver_count,
    max(total) FILTER (side = 'receiver') AS receiver_amount
FROM txn_history LEFT JOIN activity USING (row_id)
GROUP BY row_id
