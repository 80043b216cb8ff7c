"""Fits fraud models with MLlib's distributed random forest."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from txnscore.functions.features import (
    is_complete,
    is_fraud,
    is_labelled,
    is_legit,
    label,
)
from txnscore.model.encoding import Encoding, Summary, summarise
from txnscore.model.forest import FraudModel
from txnscore.model.mllib import ForestSettings, forest_trees
from txnscore.operators.sampling import ClassCounts
from txnscore.schema import MODEL_INPUTS
from txnscore.workspace import cached, checkpoint_frame

# Each task holds split statistics for every active node, so use few partitions but cap their size.
# A partition needs enough work (rows * trees) to justify the task startup overhead.
_MIN_PARTITIONS = 8
_MIN_VISITS_PER_PARTITION = 100_000
_MAX_ROWS_PER_PARTITION = 250_000

_CONCURRENT_FITS = 4

Item = TypeVar("Item")
Result = TypeVar("Result")


class TrainingSet(NamedTuple):
    """Encoded rows with the columns ``features`` and ``label``, ready for any MLlib classifier."""

    encoding: Encoding
    classes: ClassCounts
    vectors: DataFrame


def build_training_set(rows: DataFrame, tree_count: int) -> TrainingSet:
    """Fit an encoding on labelled rows and checkpoint the feature vectors of the complete ones."""
    with cached(
        rows.filter(is_labelled()).select("row_id", "is_fraud", *MODEL_INPUTS)
    ) as labelled_df:
        count_exprs = {"legit": count_if(is_legit()), "fraud": count_if(is_fraud())}
        summary = Summary(summarise(labelled_df, **count_exprs).collect())
        legit, fraud = (
            sum(part[name] for part in summary.parts) for name in count_exprs
        )
        class_counts = ClassCounts(legit, fraud, unlabelled=0)
        encoding = summary.encoding()
        class_counts.require_both()
        partitioned_df = repartition_by_row_id(
            labelled_df.filter(is_complete()), class_counts.labelled, tree_count
        )
        features = array_to_vector(encoding.scaled_vector()).alias("features")
        train_df = checkpoint_frame(partitioned_df.select(features, binary_label()))
        return TrainingSet(encoding, class_counts, train_df)


def repartition_by_row_id(
    rows: DataFrame, row_count: int, tree_count: int
) -> DataFrame:
    """Repartition and sort training rows by ``row_id`` for deterministic training.

    MLlib's bootstrap sampling depends on partitioning and row order. Fixing both makes the model
    independent of input file layout, cluster size and task recomputation.
    """
    max_partitions = math.ceil(row_count * tree_count / _MIN_VISITS_PER_PARTITION)
    task_waves = math.ceil(row_count / (_MIN_PARTITIONS * _MAX_ROWS_PER_PARTITION))
    partition_count = min(max_partitions, task_waves * _MIN_PARTITIONS)
    return rows.repartition(partition_count, "row_id").sortWithinPartitions("row_id")


def binary_label() -> Column:
    """Return ``label`` with binary class metadata, saving MLlib a pass to infer the class count."""
    return label().alias(
        "label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}}
    )


def fit_model(
    rows: DataFrame,
    name: str = "trained",
    settings: ForestSettings = ForestSettings(),
    weigh_classes_equally: bool = False,
) -> FraudModel:
    """Fit an encoding and a forest on rows with ``row_id``, ``is_fraud`` and the model inputs."""
    classifier = settings.classifier()
    encoding, class_counts, train_df = build_training_set(rows, settings.tree_count)
    if weigh_classes_equally:
        class_size = when(col("label") == 1, class_counts.fraud).otherwise(
            class_counts.legit
        )
        train_df = train_df.withColumn("weight", class_counts.labelled / 2 / class_size)
        classifier.setWeightCol("weight")
    return FraudModel(
        name, encoding, forest_trees(rows.sparkSession, classifier.fit(train_df))
    )


def fit_concurrently(
    spark: SparkSession, fit_func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent fits in a thread pool to keep executors busy between stages."""
    with ThreadPoolExecutor(_CONCURRENT_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit_func), item)
            for item in items
        ]
        return [future.result() for future in futures]
