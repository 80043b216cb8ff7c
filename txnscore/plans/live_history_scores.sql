-- The complete history, scored by the live model.
WITH inputs AS (SELECT row_id AS id, 'live' AS model_name, * FROM ({{history}}) WHERE complete)
SELECT * FROM ({{forest_scores}})
