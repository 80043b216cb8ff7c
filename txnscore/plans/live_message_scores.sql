-- The scorable messages, scored by the live model.
WITH inputs AS (SELECT msg_id AS id, 'live' AS model_name, * FROM ({{messages}}) WHERE scorable)
SELECT * FROM ({{forest_scores}})
