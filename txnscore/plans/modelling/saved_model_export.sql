WITH inputs AS (
    SELECT msg_id AS id, *
    FROM ({{messages}}) CROSS JOIN (SELECT model_name FROM fraud_models)
    WHERE scorable
)
SELECT model_name, msg_id, fraud_prediction, fraud_probability FROM ({{forest_scores}})
