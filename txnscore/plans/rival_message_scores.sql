-- The scorable messages, scored by the live model and by the candidate.
WITH inputs AS (
    SELECT msg_id AS id, unnest(['live', 'candidate']) AS model_name, *
    FROM ({{messages}})
    WHERE scorable
)
SELECT * FROM ({{forest_scores}})
