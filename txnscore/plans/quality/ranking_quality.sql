WITH ranked AS (
    SELECT
        model_name,
        is_fraud,
        round(fraud_probability, 9) AS p,
        sum(1 - is_fraud) OVER (PARTITION BY model_name ORDER BY p) AS legit_at_most,
        sum(1 - is_fraud) OVER (PARTITION BY model_name, p) AS legit_tied,
        avg(is_fraud) OVER (PARTITION BY model_name ORDER BY p DESC) AS fraud_share_at_least
    FROM ({{all_history_scores}})
)
SELECT
    model_name,
    count(*) FILTER (is_fraud = 1) AS fraud_rows,
    count(*) FILTER (is_fraud = 0) AS legit_rows,
    avg(legit_at_most - legit_tied / 2) FILTER (is_fraud = 1) / nullif(legit_rows, 0) AS roc_auc,
    if(legit_rows > 0, avg(fraud_share_at_least) FILTER (is_fraud = 1), NULL) AS average_precision
FROM fraud_models LEFT JOIN ranked USING (model_name)
GROUP BY model_name
