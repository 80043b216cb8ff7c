SELECT
    (2 - grouping(txn_type) - grouping(from_to))::INTEGER AS segment_level,
    txn_type,
    from_to,
    {{confusion_counts}},
    tp / nullif(tp + fn, 0) AS fraud_recall,
    coalesce(sum(amount) FILTER (is_fraud = 1 AND NOT alert), 0) AS missed_amount
FROM ({{live_history_scores}})
WHERE usable
GROUP BY ROLLUP (txn_type, from_to)
