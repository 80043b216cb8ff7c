"""Explains model predictions, both for individual alerts and across whole datasets."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    lead,
    lit,
    map_from_arrays,
    struct,
)

from txnscore.errors import TrainingError
from txnscore.frames import create_small_df
from txnscore.functions.draws import DEFAULT_SEED, random_group, uniform_draw
from txnscore.functions.features import is_fraud, is_legit
from txnscore.functions.metrics import confusion_counts, is_alert, metric
from txnscore.model.forest import FraudModel, Node
from txnscore.model.leaf_table import LeafTable
from txnscore.model.scoring import score, score_variants
from txnscore.operators.transactions import usable
from txnscore.schema import MODEL_INPUTS

_ROWS_PER_SHUFFLE_BLOCK = 4_096


def explain_alerts(transactions: DataFrame, model: FraudModel) -> DataFrame:
    """Return one row per alert and feature, with the feature's ``contribution`` to the probability.

    At each split on a decision path, the change in fraud share is attributed to the split feature.
    ``base_probability`` plus the nine contributions equals the alert's probability.
    """
    leaf_table = LeafTable(model)
    slot_to_feature = _slot_input_indices(model)
    path_contributions = np.zeros((len(leaf_table.paths), len(MODEL_INPUTS)))
    for path_index, path in enumerate(leaf_table.paths):
        for edge in path.moves:
            path_contributions[path_index, slot_to_feature[edge.parent.slot]] += (
                edge.child.share - edge.parent.share
            )
    contributions = leaf_table.sum_over_trees(path_contributions / len(model.trees))
    contributions_by_feature = map_from_arrays(lit(list(MODEL_INPUTS)), "contributions")
    return (
        score(transactions, model)
        .filter(is_alert())
        .withColumn("contributions", contributions)
        .withColumn("base_probability", lit(model.base_probability))
        .select("*", explode(contributions_by_feature).alias("feature", "contribution"))
        .drop("contributions")
    )


def compute_partial_dependence(
    transactions: DataFrame, model: FraudModel, grid: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Compute mean probability and alert rate, fixing one feature at a time to each grid value."""
    grid_points = [(name, value) for name, values in grid.items() for value in values]
    variants = [(name, lit(float(value))) for name, value in grid_points]
    variant_stats = (
        score_variants(transactions, model, variants)
        .groupBy("variant_no")
        .agg(
            count("*").alias("row_count"),
            avg("fraud_probability").alias("mean_probability"),
            avg("fraud_prediction").alias("alert_rate"),
        )
    )
    indexed_points = [(index, *point) for index, point in enumerate(grid_points)]
    schema = "variant_no int, feature string, grid_value int"
    return (
        create_small_df(transactions.sparkSession, indexed_points, schema)
        .join(variant_stats, "variant_no", "left")
        .fillna(0, ["row_count"])
        .drop("variant_no")
    )


def compute_permutation_importance(
    history: DataFrame, model: FraudModel, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute the drop in balanced accuracy when each feature in turn is permuted across rows."""
    variants = [(name, col(f"donor.{name}")) for name in MODEL_INPUTS]
    baseline_variant = "step", col("step")
    accuracies = (
        score_variants(
            _with_permuted_inputs(usable(history), seed),
            model,
            [*variants, baseline_variant],
        )
        .groupBy("variant_no")
        .agg(*confusion_counts())
        .select("variant_no", metric("balanced_accuracy").alias("quality"))
    )
    pivot_columns = (
        expr(f"max(quality) FILTER (WHERE variant_no = {index}) AS {name}")
        for index, name in enumerate((*MODEL_INPUTS, "base_quality"))
    )
    return (
        accuracies.agg(*pivot_columns)
        .unpivot("base_quality", None, "feature", "shuffled_quality")
        .selectExpr(
            "feature",
            "base_quality",
            "shuffled_quality",
            "base_quality - shuffled_quality AS importance",
        )
    )


def compute_impurity_importance(model: FraudModel) -> dict[str, float]:
    """Return each feature's share of the Gini impurity decrease, averaged over trees that split."""
    slot_to_feature = _slot_input_indices(model)
    gains = np.zeros((len(model.trees), len(MODEL_INPUTS)))
    for tree_index, (_, nodes) in enumerate(model.trees):
        for node in nodes:
            if not node.is_leaf:
                child_impurity = _weighted_gini(nodes[node.left_pos]) + _weighted_gini(
                    nodes[node.right_pos]
                )
                gains[tree_index, slot_to_feature[node.slot]] += max(
                    0.0, _weighted_gini(node) - child_impurity
                )
    gains = gains[gains.sum(axis=1) > 0]
    if not len(gains):
        raise TrainingError(
            "No tree splits, so no input is more important than another"
        )
    normalized_gains = gains / gains.sum(axis=1, keepdims=True)
    return dict(zip(MODEL_INPUTS, normalized_gains.mean(axis=0).tolist()))


def observed_leaf_shares(history: DataFrame, model: FraudModel) -> DataFrame:
    """Compare each leaf's saved fraud share with that observed in the usable rows reaching it."""
    saved_shares = [
        (tree.tree_id, position, node.share)
        for tree in model.trees
        for position, node in enumerate(tree.nodes)
        if node.is_leaf
    ]
    leaf_table = LeafTable(model)
    leaf_counts = leaf_table.count_visits(
        usable(history), legit_rows=is_legit(), fraud_rows=is_fraud()
    )
    return (
        create_small_df(
            history.sparkSession,
            saved_shares,
            "tree_id bigint, node_pos int, saved_share double",
        )
        .join(leaf_counts, ["tree_id", "node_pos"], "left")
        .fillna(0, ["legit_rows", "fraud_rows"])
        .selectExpr(
            *leaf_counts.columns,
            "saved_share",
            "try_divide(fraud_rows, legit_rows + fraud_rows) AS observed_share",
        )
    )


def _with_permuted_inputs(df: DataFrame, seed: int) -> DataFrame:
    """Add ``donor``, the features of another row, sampled uniformly without replacement.

    Rows are assigned to small random blocks, and each block is randomly ordered and circularly
    shifted. This permutes the whole table with one shuffle and no global sort.
    """
    num_blocks = max(1, df.count() // _ROWS_PER_SHUFFLE_BLOCK)
    block_window = Window.partitionBy(random_group("shuffle block", num_blocks, seed))
    block_window = block_window.orderBy(uniform_draw("shuffle order", seed), "row_id")
    features = struct(*MODEL_INPUTS)
    shifted_features = coalesce(
        lead(features).over(block_window), first(features).over(block_window)
    )
    return df.withColumn("donor", shifted_features)


def _slot_input_indices(model: FraudModel) -> list[int]:
    return [MODEL_INPUTS.index(name) for name in model.encoding.slot_inputs]


def _weighted_gini(node: Node) -> float:
    """Return the node's Gini impurity multiplied by its total sample weight."""
    return node.gini * node.weight
