"""Model exchange with Spark jobs in any language, using MLlib's ``PipelineModel`` format."""

import math
from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.feature import (
    MinMaxScaler,
    MinMaxScalerModel,
    OneHotEncoder,
    OneHotEncoderModel,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from txnscore.errors import ModelError
from txnscore.functions.features import is_labelled
from txnscore.model.encoding import Encoding
from txnscore.model.forest import FraudModel, Node, Tree
from txnscore.model.mllib import ForestSettings, forest_trees
from txnscore.model.training import repartition_by_row_id, binary_label
from txnscore.operators.sampling import count_classes
from txnscore.operators.transactions import complete
from txnscore.schema import CATEGORY_INPUTS, FIELDS, MODEL_INPUTS, NUMERIC_INPUTS
from txnscore.workspace import cached, checkpoint_frame

# Input column names of the MLlib pipeline: the fields' wire names plus the derived features.
_STAGE_INPUTS = {
    **{field.column: field.wire_name for field in FIELDS},
    "from_to": "fromTo",
    "hour_of_day": "HourOfDay",
}
NUMBER_COLUMNS = [_STAGE_INPUTS[name] for name in NUMERIC_INPUTS]
CATEGORY_COLUMNS = [_STAGE_INPUTS[name] for name in CATEGORY_INPUTS]

# Maximum number of decimal places in step and monetary values.
_INPUT_DECIMALS = 6

_Scaling = Callable[[float, float], float]


def fit_pipeline_model(
    df: DataFrame, settings: ForestSettings = ForestSettings()
) -> PipelineModel:
    """Fit the standard model with built-in MLlib stages, so any Spark job can load and apply it."""
    index_cols, ohe_cols = (
        [f"{c}_{suffix}" for c in CATEGORY_INPUTS] for suffix in ("no", "slots")
    )
    feature_cols = NUMBER_COLUMNS + ohe_cols
    stages = [
        StringIndexer(
            inputCols=CATEGORY_COLUMNS, outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=ohe_cols),
        VectorAssembler(
            inputCols=feature_cols, outputCol="unscaled", handleInvalid="skip"
        ),
        MinMaxScaler(inputCol="unscaled", outputCol="features"),
        settings.classifier(),
    ]
    with cached(
        df.filter(is_labelled()).select("row_id", "is_fraud", *MODEL_INPUTS)
    ) as labelled_df:
        class_counts = count_classes(complete(labelled_df))
        class_counts.require_both()
        partitioned_df = checkpoint_frame(
            repartition_by_row_id(
                labelled_df, class_counts.labelled, settings.tree_count
            )
        )
    # MLlib rejects an empty label as an attribute name, so treat an empty type as null.
    cleaned_df = partitioned_df.withColumn("txn_type", expr("nullif(txn_type, '')"))
    train_df = _with_stage_inputs(cleaned_df).select("*", binary_label())
    # Copying drops the training summary, which would serialize the session into every scoring task.
    return Pipeline(stages=stages).fit(train_df).copy()


def score_with_pipeline_model(
    df: DataFrame, pipeline_model: PipelineModel, prefix: str = "fraud"
) -> DataFrame:
    """Score complete rows with the MLlib pipeline, adding prediction and probability columns."""
    return pipeline_model.transform(_with_stage_inputs(df)).select(
        *df.columns,
        col("prediction").alias(f"{prefix}_prediction", metadata={}),
        vector_to_array("probability")[1].alias(f"{prefix}_probability"),
    )


def from_pipeline_model(
    spark: SparkSession, pipeline_model: PipelineModel, name: str
) -> FraudModel:
    """Build a ``FraudModel`` from fitted indexers, one-hot encoders, assembler, scaler and forest.

    Each slot is mapped back to its source column, so the inputs may be assembled in any order.
    Raises ``ModelError`` if the conversion could change the pipeline's scores.
    """
    stage_types = VectorAssembler, MinMaxScalerModel, RandomForestClassificationModel
    _expect(len(pipeline_model.stages) > len(stage_types), "more stages")
    *encoding_stages, assembler, scaler, forest = pipeline_model.stages
    _expect(
        all(map(isinstance, (assembler, scaler, forest), stage_types))
        and assembler.getOutputCol() == scaler.getInputCol()
        and scaler.getOutputCol() == forest.getFeaturesCol(),
        "the stages to end with an assembler, a min-max scaler and a forest that feed each other",
    )
    _expect((scaler.getMin(), scaler.getMax()) == (0, 1), "scaling from 0 to 1")
    _expect(
        forest.numClasses == 2 and not forest.isSet("thresholds"),
        "two classes, cut at 0.5",
    )

    blocks = _one_hot_blocks(encoding_stages)
    columns = [
        blocks.get(column, (column, [None])) for column in assembler.getInputCols()
    ]
    labels = dict(
        blocks[column] for column in assembler.getInputCols() if column in blocks
    )
    inputs = NUMBER_COLUMNS + CATEGORY_COLUMNS
    slot_inputs = [column for column, slots in columns for _ in slots]
    _expect(
        sorted(column for column, _ in columns) == sorted(inputs)
        and labels.keys() == set(CATEGORY_COLUMNS)
        and len(slot_inputs) == forest.numFeatures,
        f"a vector of {', '.join(inputs)}, with one slot per label",
    )
    source_slots = sorted(
        range(len(slot_inputs)), key=lambda slot: inputs.index(slot_inputs[slot])
    )
    slot_map = {source: target for target, source in enumerate(source_slots)}
    bounds = scaler.originalMin, scaler.originalMax
    ranges = (tuple(bound.toArray()[source_slots].tolist()) for bound in bounds)
    encoding = Encoding(
        *(tuple(labels[column]) for column in CATEGORY_COLUMNS), *ranges
    )

    def convert_node(node: Node) -> Node:
        if node.is_leaf:
            return node
        return rescale_split_threshold(
            node._replace(slot=slot_map[node.slot]), encoding, multiplied, divided
        )

    trees = (
        Tree(i, tuple(map(convert_node, nodes)))
        for i, nodes in forest_trees(spark, forest)
    )
    return FraudModel(name, encoding, tuple(trees))


def divided(offset: float, span: float) -> float:
    """Scale an offset from the minimum by dividing by the range, as ``Encoding`` does."""
    return offset / span


def multiplied(offset: float, span: float) -> float:
    """Scale by the range's reciprocal, as MLlib does. Can differ from division in the last bit."""
    return offset * (1 / span)


def rescale_split_threshold(
    node: Node, encoding: Encoding, old_scale: _Scaling, new_scale: _Scaling
) -> Node:
    """Adjust a threshold so values take the same branch under ``new_scale`` as ``old_scale``.

    If the new scaling maps two adjacent doubles to the same result, the value rounded to the input
    precision determines the branch. This matters for, e.g., step 11 at a split between 10 and 12.
    """
    low = encoding.slot_min[node.slot]
    span = encoding.slot_max[node.slot] - low
    boundary = node.threshold * span
    if not span or not math.isfinite(boundary):
        return node
    candidates = [
        boundary + half_ulps * math.ulp(boundary) / 2 for half_ulps in range(-6, 7)
    ]
    left_values = [
        new_scale(x, span) for x in candidates if old_scale(x, span) <= node.threshold
    ]
    threshold = max(left_values)
    rounded_offset = round(low + boundary, _INPUT_DECIMALS) - low
    if old_scale(rounded_offset, span) <= node.threshold:
        return node._replace(threshold=max(threshold, new_scale(rounded_offset, span)))
    max_threshold = math.nextafter(new_scale(rounded_offset, span), -math.inf)
    return node._replace(threshold=min(threshold, max_threshold))


def _one_hot_blocks(stages: list[Transformer]) -> dict[str, tuple[str, list[str]]]:
    """Map each one-hot output column to its source categorical column and labels."""
    indexed_cols, blocks = {}, {}
    for stage in stages:
        is_indexer = isinstance(stage, StringIndexerModel)
        _expect(
            is_indexer or isinstance(stage, OneHotEncoderModel),
            f"no {type(stage).__name__}",
        )
        if stage.isSet("inputCols"):
            col_pairs = zip(stage.getInputCols(), stage.getOutputCols())
        else:
            col_pairs = [(stage.getInputCol(), stage.getOutputCol())]
        for i, (input_col, output_col) in enumerate(col_pairs):
            if is_indexer:
                _expect(
                    stage.getHandleInvalid() == "keep",
                    "indexers that keep unknown values",
                )
                indexed_cols[output_col] = input_col, list(stage.labelsArray[i])
            else:
                uses_defaults = (
                    stage.getDropLast() and stage.getHandleInvalid() == "error"
                )
                _expect(
                    uses_defaults and input_col in indexed_cols,
                    "encoders of indexes that drop the last slot",
                )
                blocks[output_col] = indexed_cols[input_col]
    return blocks


def _expect(condition: bool, expected: str) -> None:
    if not condition:
        raise ModelError(f"Expected {expected}")


def _with_stage_inputs(df: DataFrame) -> DataFrame:
    return df.withColumns({_STAGE_INPUTS[name]: col(name) for name in MODEL_INPUTS})
