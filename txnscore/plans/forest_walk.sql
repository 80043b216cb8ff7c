-- Every node that each row of the relation "inputs" (id, model_name, the nine inputs) passes.
WITH RECURSIVE
vectors AS (
    SELECT
        id,
        model_name,
        list_transform(
            [step, amount, old_balance_orig, new_balance_orig, new_balance_dest, old_balance_dest,
             hour_of_day]::DOUBLE[]
            || list_transform(type_labels, lambda l: (l IS NOT DISTINCT FROM txn_type)::DOUBLE)
            || list_transform(pair_labels, lambda l: (l IS NOT DISTINCT FROM from_to)::DOUBLE),
            lambda x, i: if(
                slot_max[i] = slot_min[i], 0.5, (x - slot_min[i]) / (slot_max[i] - slot_min[i])
            )
        ) AS scaled
    FROM inputs JOIN fraud_models USING (model_name)
),
tree_nodes AS ({{tree_nodes}}),
walk AS (
    SELECT id, tree_nodes.*, NULL::INTEGER AS parent_slot, NULL::DOUBLE AS parent_share
    FROM vectors JOIN tree_nodes USING (model_name)
    WHERE node_pos = 0
    UNION ALL
    SELECT moved.id, tree_nodes.*, moved.slot, moved.share
    FROM (
        SELECT *, if(scaled[slot + 1] <= threshold, left_pos, right_pos) AS next_pos
        FROM walk JOIN vectors USING (id, model_name)
        WHERE slot >= 0
    ) AS moved
    JOIN tree_nodes ON tree_nodes.tree_id = moved.tree_id AND tree_nodes.node_pos = moved.next_pos
)
SELECT * FROM walk
