WITH traffic AS (SELECT * FROM ({{messages}}) WHERE scorable),
paired AS (SELECT * FROM fraud_models LEFT JOIN traffic ON true),
checked AS (
    SELECT
        model_name,
        msg_id,
        feature,
        value < slot_min[slot + 1] AS below,
        value > slot_max[slot + 1] AS above,
        false AS unknown
    FROM (SELECT *, {{numeric_values}} FROM paired)
    UNION ALL
    SELECT
        model_name,
        msg_id,
        unnest(['txn_type', 'from_to']),
        false,
        false,
        unnest([list_contains(type_labels, txn_type), list_contains(pair_labels, from_to)])
            IS NOT TRUE
    FROM paired
)
SELECT
    model_name,
    feature,
    count(msg_id) AS message_count,
    count(msg_id) FILTER (below) AS below_count,
    count(msg_id) FILTER (above) AS above_count,
    count(msg_id) FILTER (unknown) AS unknown_count,
    (below_count + above_count + unknown_count) / nullif(message_count, 0) AS uncovered_share
FROM checked
GROUP BY model_name, feature
