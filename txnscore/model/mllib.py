"""Configures MLlib's distributed random forest and extracts its fitted trees as Python objects."""

from collections import defaultdict
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import SparkSession

from txnscore.errors import ModelError
from txnscore.functions.draws import DEFAULT_SEED
from txnscore.model.forest import Node, Tree
from txnscore.workspace import temporary_folder

# Minimum depth at which caching each row's node IDs between levels is worth the memory.
_DEEP_TREE_DEPTH = 7

# The subset of MLlib's saved node schema needed to build a FraudModel.
_SAVED_NODE_SCHEMA = (
    "treeID int, nodeData struct<id int, impurityStats array<double>, leftChild int,"
    " rightChild int, split struct<featureIndex int, leftCategoriesOrThreshold array<double>,"
    " numCategories int>>"
)


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. The defaults match the standard model."""

    tree_count: int = 100
    max_depth: int = 5
    max_bins: int = 32
    seed: int = DEFAULT_SEED

    def classifier(self) -> RandomForestClassifier:
        """Create an unfitted classifier that reads the ``features`` and ``label`` columns."""
        return _ForestClassifier(
            numTrees=self.tree_count,
            maxDepth=self.max_depth,
            maxBins=self.max_bins,
            featureSubsetStrategy="sqrt",
            seed=self.seed,
            cacheNodeIds=self.max_depth >= _DEEP_TREE_DEPTH,
        )


class _FittedForest(RandomForestClassificationModel):
    """A forest model that creates the Python wrappers for its trees lazily.

    PySpark evaluates the inherited cached property during parameter discovery after each fit,
    which costs thousands of JVM calls.
    """

    @property
    def trees(self) -> list:
        return super().trees


class _ForestClassifier(RandomForestClassifier):
    def _create_model(self, java_model) -> _FittedForest:
        return _FittedForest(java_model)


def forest_trees(
    spark: SparkSession, forest: RandomForestClassificationModel
) -> tuple[Tree, ...]:
    """Extract the forest's trees. PySpark exposes node class weights only in the saved model."""
    with temporary_folder(spark, "forest") as temp_dir:
        forest.save(temp_dir)
        nodes_df = spark.read.schema(_SAVED_NODE_SCHEMA).parquet(f"{temp_dir}/data")
        node_rows = nodes_df.selectExpr(
            "treeID",
            "nodeData.id",
            "nodeData.split.numCategories",
            "nodeData.split.featureIndex AS slot",
            "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0) AS threshold",
            "nodeData.leftChild AS left_pos",
            "nodeData.rightChild AS right_pos",
            "nodeData.impurityStats[0] AS legit_weight",
            "nodeData.impurityStats[1] AS fraud_weight",
        ).collect()
    nodes_by_tree = defaultdict(list)
    for tree_id, _, category_count, *node_fields in sorted(node_rows):
        if category_count > 0:
            raise ModelError(
                "The forest splits on categories; only thresholds are supported"
            )
        nodes_by_tree[tree_id].append(Node(*node_fields))
    return tuple(
        Tree(tree_id, tuple(nodes)) for tree_id, nodes in nodes_by_tree.items()
    )
