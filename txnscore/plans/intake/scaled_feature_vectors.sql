WITH known_labels AS ({{history_labels}}),
ranges AS (
    SELECT position, min(value) AS low, max(value) AS high
    FROM
        (SELECT {{history_vector}} AS vector FROM ({{history}}), known_labels WHERE complete),
        unnest(vector) WITH ORDINALITY AS entries(value, position)
    GROUP BY position
),
entries AS (
    SELECT msg_id, value, position
    FROM
        (SELECT msg_id, {{history_vector}} AS vector
         FROM ({{messages}}), known_labels
         WHERE scorable),
        unnest(vector) WITH ORDINALITY AS entries(value, position)
)
SELECT
    msg_id,
    (position - 1)::INTEGER AS slot,
    if(high = low, 0.5, (value - low) / (high - low)) AS scaled_value
FROM entries JOIN ranges USING (position)
WHERE scaled_value <> 0
