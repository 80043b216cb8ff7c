-- One row per node of every saved tree.
SELECT
    model_name,
    tree_id,
    (position - 1)::INTEGER AS node_pos,
    node.slot,
    node.threshold,
    node.left_pos,
    node.right_pos,
    node.fraud_weight / (node.legit_weight + node.fraud_weight) AS share
FROM model_trees, unnest(nodes) WITH ORDINALITY AS listed(node, position)
