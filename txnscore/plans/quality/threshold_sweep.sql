SELECT
    threshold_pct::INTEGER AS threshold_pct,
    {{confusion_counts}},
    tp / nullif(tp + fp, 0) AS fraud_precision,
    tp / nullif(tp + fn, 0) AS fraud_recall,
    coalesce(sum(amount) FILTER (is_fraud = 1 AND alert), 0) AS caught_amount,
    coalesce(sum(amount) FILTER (is_fraud = 0 AND alert), 0) AS blocked_legit_amount
FROM (
    SELECT threshold_pct, is_fraud, amount, fraud_probability > threshold_pct / 100 AS alert
    FROM range(101) AS thresholds(threshold_pct) LEFT JOIN ({{live_history_scores}}) ON usable
)
GROUP BY threshold_pct
