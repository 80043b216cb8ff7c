WITH inputs AS (SELECT msg_id AS id, 'live' AS model_name, * FROM ({{messages}}) WHERE scorable),
passed AS ({{forest_walk}}),
alerts AS (
    SELECT
        id,
        favg(share) FILTER (node_pos = 0) AS base_probability,
        favg(share) FILTER (slot = -1) AS fraud_probability,
        count(*) FILTER (node_pos = 0) AS tree_count
    FROM passed
    GROUP BY id
    HAVING fraud_probability > 0.5
),
credits AS (
    SELECT
        id,
        least(parent_slot, 7) + (parent_slot >= 7 + len(type_labels))::INTEGER AS input_no,
        fsum(share - parent_share) AS credit
    FROM passed JOIN fraud_models USING (model_name)
    GROUP BY ALL
)
SELECT
    id AS msg_id,
    feature,
    coalesce(credit, 0) / tree_count AS contribution,
    base_probability,
    fraud_probability
FROM (
    SELECT
        *,
        unnest(range(9)) AS input_no,
        unnest(['step', 'amount', 'old_balance_orig', 'new_balance_orig', 'new_balance_dest',
                'old_balance_dest', 'hour_of_day', 'txn_type', 'from_to']) AS feature
    FROM alerts
)
LEFT JOIN credits USING (id, input_no)
