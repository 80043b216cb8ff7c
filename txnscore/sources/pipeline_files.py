"""Save models in Spark's native ``PipelineModel`` format for Scala, Java and Python jobs.

A saved pipeline has one subdirectory per stage and a metadata file listing them. Stages are written
under new names before the metadata is replaced, so a failed save leaves the previous model intact.
Unused stages from previous models are not cleaned up.
"""

import json
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import (
    MinMaxScaler,
    OneHotEncoder,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import SparkSession

from txnscore import filesystem
from txnscore.errors import SettingsError
from txnscore.frames import create_small_df
from txnscore.model.encoding import Encoding
from txnscore.model.forest import NO_POSITION, FraudModel, Tree
from txnscore.model.interchange import (
    CATEGORY_COLUMNS,
    NUMBER_COLUMNS,
    divided,
    multiplied,
    rescale_split_threshold,
)

# Class names and table schemas of the MLlib persistence format.
_PIPELINE_CLASS = "org.apache.spark.ml.PipelineModel"
_FOREST_CLASS = "org.apache.spark.ml.classification.RandomForestClassificationModel"
_TREE_CLASS = "org.apache.spark.ml.classification.DecisionTreeClassificationModel"
_TREES_SCHEMA = "treeID int, metadata string, weights double"
_NODES_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double,"
    " impurityStats array<double>, rawCount bigint, gain double, leftChild int, rightChild int,"
    " split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)


class WritableStage(Protocol):
    """An object that can be saved as a pipeline stage."""

    uid: str

    def save(self, path: str) -> None:
        """Write the stage to ``path``."""


def export_model(spark: SparkSession, model: FraudModel, location: str) -> None:
    """Export a model's labels, ranges and trees as built-in MLlib stages with equivalent scoring.

    The stages read the fields by their wire names, ``fromTo`` and ``HourOfDay``.
    """
    forest = _RandomForestStage(spark, model, f"rfc_{uuid.uuid4().hex[:12]}")
    save_pipeline(
        spark, [*_build_encoding_stages(spark, model.encoding), forest], location
    )


def save_pipeline(
    spark: SparkSession, stages: Sequence[WritableStage], location: str
) -> None:
    """Save newly built stages as the pipeline at ``location``, replacing any existing one."""
    validate_pipeline_location(spark, location)
    num_digits = len(str(len(stages)))
    for index, stage in enumerate(stages):
        stage.save(f"{location}/stages/{index:0{num_digits}d}_{stage.uid}")
    uid = f"pipeline_{uuid.uuid4().hex[:12]}"
    stage_uids = [stage.uid for stage in stages]
    _write_metadata(
        spark,
        location,
        _metadata(spark, _PIPELINE_CLASS, uid, {"stageUids": stage_uids}),
    )


def validate_pipeline_location(spark: SparkSession, location: str) -> None:
    """Raise if ``location`` contains anything other than a saved pipeline."""
    has_content = filesystem.is_file(spark, location) or filesystem.exists(
        spark, f"{location}/*"
    )
    if has_content and not filesystem.exists(spark, f"{location}/stages"):
        raise SettingsError(f"{location} exists and is not a saved pipeline")
    filesystem.require_replaceable(spark, f"{location}/metadata")


def _build_encoding_stages(
    spark: SparkSession, encoding: Encoding
) -> list[Transformer]:
    """Build the MLlib feature stages that reproduce ``encoding``.

    MLlib can only create an encoder or scaler by fitting, so both are fitted on minimal data
    derived from the known labels and ranges.
    """
    labels = dict(zip(CATEGORY_COLUMNS, (encoding.type_labels, encoding.pair_labels)))
    input_cols = [name for name in CATEGORY_COLUMNS if labels[name]]
    index_cols, ohe_cols = (
        [f"{name}_{suffix}" for name in input_cols] for suffix in ("no", "slots")
    )
    stages = [
        StringIndexerModel.from_labels(list(labels[name]), name, index_col, "keep")
        for name, index_col in zip(input_cols, index_cols)
    ]
    if "" in encoding.type_labels + encoding.pair_labels:
        # MLlib rejects empty labels as feature names, so strip the index columns' label metadata.
        projection = ", ".join(
            f"{index_col} + 0 AS {index_col}_unnamed" for index_col in index_cols
        )
        stages.append(SQLTransformer(statement=f"SELECT *, {projection} FROM __THIS__"))
        index_cols = [f"{index_col}_unnamed" for index_col in index_cols]
    if input_cols:
        null_df = spark.range(1).selectExpr(
            *(f"string(NULL) AS {name}" for name in input_cols)
        )
        indexed_df = PipelineModel(stages).transform(null_df)
        stages.append(
            OneHotEncoder(inputCols=index_cols, outputCols=ohe_cols).fit(indexed_df)
        )
    bounds = create_small_df(
        spark, [[encoding.slot_min], [encoding.slot_max]], "ends array<double>"
    )
    bounds = bounds.select(array_to_vector("ends").alias("unscaled"))
    feature_cols = NUMBER_COLUMNS + ohe_cols
    return [
        *stages,
        VectorAssembler(
            inputCols=feature_cols, outputCol="unscaled", handleInvalid="skip"
        ),
        MinMaxScaler(inputCol="unscaled", outputCol="features").fit(bounds),
    ]


@dataclass(frozen=True)
class _RandomForestStage:
    """A stage that writes MLlib's forest files directly, as MLlib cannot build one from trees."""

    spark: SparkSession
    model: FraudModel
    uid: str

    def save(self, path: str) -> None:
        spark = self.spark
        encoding = self.model.encoding
        trees = self.model.trees
        params = {"impurity": "gini"}
        tree_rows = [
            (i, _metadata(spark, _TREE_CLASS, f"dtc_{i}", params), 1.0)
            for i in range(len(trees))
        ]
        node_rows = [
            (i, node)
            for i, tree in enumerate(trees)
            for node in _saved_nodes(tree, encoding)
        ]
        create_small_df(spark, tree_rows, _TREES_SCHEMA).coalesce(1).write.parquet(
            f"{path}/treesMetadata"
        )
        create_small_df(spark, node_rows, _NODES_SCHEMA).coalesce(1).write.parquet(
            f"{path}/data"
        )
        sizes = {
            "numFeatures": len(encoding.slot_min),
            "numClasses": 2,
            "numTrees": len(trees),
        }
        forest_params = params | {"numTrees": len(trees)}
        _write_metadata(
            spark,
            path,
            _metadata(spark, _FOREST_CLASS, self.uid, forest_params, **sizes),
        )


def _saved_nodes(tree: Tree, encoding: Encoding) -> list[dict]:
    """Serialize nodes with breadth-first IDs, since the format requires parents before children."""
    queue, node_rows = [tree.nodes[0]], []
    for node in queue:
        child_ids = [NO_POSITION] * 2
        thresholds = []
        gain = -1.0
        if not node.is_leaf:
            child_ids = [len(queue), len(queue) + 1]
            queue += tree.nodes[node.left_pos], tree.nodes[node.right_pos]
            thresholds = [
                rescale_split_threshold(node, encoding, divided, multiplied).threshold
            ]
            gain = (
                node.gini
                - sum(child.gini * child.weight for child in queue[-2:]) / node.weight
            )
        node_rows.append(
            {
                "id": len(node_rows),
                "prediction": float(node.fraud_weight > node.legit_weight),
                "impurity": node.gini,
                "impurityStats": [node.legit_weight, node.fraud_weight],
                "rawCount": round(node.weight),
                "gain": gain,
                "leftChild": child_ids[0],
                "rightChild": child_ids[1],
                "split": {
                    "featureIndex": node.slot,
                    "leftCategoriesOrThreshold": thresholds,
                    "numCategories": -1,
                },
            }
        )
    return node_rows


def _metadata(
    spark: SparkSession, kind: str, uid: str, settings: dict, **sizes: int
) -> str:
    now_ms = int(time.time() * 1000)
    base_metadata = {
        "class": kind,
        "timestamp": now_ms,
        "sparkVersion": spark.version,
        "uid": uid,
    }
    return json.dumps(
        base_metadata | {"paramMap": settings, "defaultParamMap": {}} | sizes
    )


def _write_metadata(spark: SparkSession, folder: str, text: str) -> None:
    create_small_df(spark, [[text]], "value string").write.mode("overwrite").text(
        f"{folder}/metadata"
    )
