-- The usable history, scored by every saved model.
WITH inputs AS (
    SELECT row_id AS id, unnest((SELECT list(model_name) FROM fraud_models)) AS model_name, *
    FROM ({{history}})
    WHERE usable
)
SELECT * FROM ({{forest_scores}})
