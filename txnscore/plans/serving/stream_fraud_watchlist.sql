WITH scored AS MATERIALIZED ({{live_message_scores}}),
-- Each verdict holds from its confirmation until the message's next one.
verdicts AS (
    SELECT
        msg_id,
        confirmed_at,
        max(is_fraud) AS verdict,
        lead(confirmed_at) OVER (PARTITION BY msg_id ORDER BY confirmed_at) AS replaced_at
    FROM message_labels
    WHERE is_fraud IN (0, 1)
    GROUP BY msg_id, confirmed_at
),
frauds AS (
    SELECT name_dest AS account, greatest(logged_at, confirmed_at) AS known_at, replaced_at
    FROM scored JOIN verdicts USING (msg_id)
    WHERE verdict = 1
),
ends AS (
    SELECT *, unnest([name_orig, name_dest]) AS account, unnest([true, false]) AS is_sender
    FROM scored
)
SELECT
    msg_id,
    name_orig,
    name_dest,
    count(*) FILTER (is_sender) AS sender_frauds,
    count(*) FILTER (NOT is_sender) AS receiver_frauds,
    fraud_probability
FROM ends JOIN frauds USING (account)
WHERE known_at < logged_at AND coalesce(replaced_at >= logged_at, true)
GROUP BY ALL
