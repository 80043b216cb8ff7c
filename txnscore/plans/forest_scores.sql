-- The rows of the relation "inputs" with their scores.
SELECT *, (fraud_probability > 0.5)::DOUBLE AS fraud_prediction, fraud_probability > 0.5 AS alert
FROM inputs JOIN (
    SELECT id, model_name, favg(share) AS fraud_probability
    FROM ({{forest_walk}})
    WHERE slot = -1
    GROUP BY id, model_name
) USING (id, model_name)
