WITH inputs AS (SELECT row_id AS id, 'live' AS model_name, * FROM ({{history}}) WHERE usable),
visits AS (SELECT tree_id, node_pos, is_fraud FROM ({{forest_walk}}) JOIN inputs USING (id))
SELECT
    tree_id,
    node_pos,
    count(*) FILTER (is_fraud = 0) AS legit_rows,
    count(*) FILTER (is_fraud = 1) AS fraud_rows,
    share AS saved_share,
    avg(is_fraud) AS observed_share
FROM ({{tree_nodes}}) LEFT JOIN visits USING (tree_id, node_pos)
WHERE model_name = 'live' AND slot = -1
GROUP BY tree_id, node_pos, share
