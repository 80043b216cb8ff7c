SELECT
    *,
    (tp + tn) / nullif(tp + fp + tn + fn, 0) AS accuracy,
    (if(tp = 0, 0, (tp + fn) * 2 * tp / (2 * tp + fp + fn))
     + if(tn = 0, 0, (tn + fp) * 2 * tn / (2 * tn + fp + fn)))
    / nullif(tp + fp + tn + fn, 0) AS weighted_f1,
    tp / nullif(tp + fp, 0) AS fraud_precision,
    tp / nullif(tp + fn, 0) AS fraud_recall,
    2 * tp / nullif(2 * tp + fp + fn, 0) AS fraud_f1
FROM (
    SELECT model_name, {{confusion_counts}}
    FROM fraud_models LEFT JOIN ({{all_history_scores}}) USING (model_name)
    GROUP BY model_name
)
