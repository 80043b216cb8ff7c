WITH row_costs AS (
    SELECT
        txn_type,
        step,
        threshold_pct::INTEGER AS threshold_pct,
        if(fraud_probability > threshold_pct / 100, 100, is_fraud * greatest(amount, 0)) AS cost
    FROM (SELECT *, unnest(range(101)) AS threshold_pct FROM ({{live_history_scores}}) WHERE usable)
),
costs AS (
    SELECT
        txn_type,
        threshold_pct,
        coalesce(sum(cost) FILTER (step < 504), 0) AS train_cost,
        coalesce(sum(cost) FILTER (step >= 504), 0) AS test_cost
    FROM row_costs
    GROUP BY txn_type, threshold_pct
)
SELECT *, max(test_cost) FILTER (threshold_pct = 50) OVER same_type - test_cost AS test_saving
FROM costs
WINDOW same_type AS (PARTITION BY txn_type)
QUALIFY row_number() OVER (
    same_type ORDER BY round(train_cost, 2), abs(threshold_pct - 50), threshold_pct
) = 1
