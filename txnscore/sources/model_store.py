"""Save and load models.

A *catalog* is a directory containing the ``fraud_models`` and ``model_trees`` tables. A *model
location* holds one single-model catalog per version and serves the latest committed one. Updates
are therefore atomic: a scorer that starts during a save, or after a failed one, loads the previous
version.
"""

from collections import defaultdict
from dataclasses import astuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txnscore import filesystem
from txnscore.errors import ModelError
from txnscore.frames import create_small_df
from txnscore.model.encoding import Encoding
from txnscore.model.forest import FraudModel, Node, Tree
from txnscore.model.interchange import from_pipeline_model
from txnscore.sources.tables import SCHEMAS, read_table, table_path

LIVE = "live"
CANDIDATE = "candidate"

_VERSION_PREFIX = "version-"


def catalog_entry(catalog: str, name: str) -> str:
    """Return the location of a model within a catalog."""
    return f"{catalog}#{name}"


def load_model(spark: SparkSession, location: str) -> FraudModel:
    """Load from a model location, a ``catalog#name`` entry or a saved MLlib ``PipelineModel``."""
    catalog, separator, name = location.rpartition("#")
    if separator:
        return read_catalog(spark, catalog, name)[0]
    if versions := _list_version_dirs(spark, location):
        return read_catalog(spark, f"{location}/{versions[-1]}")[0]
    if filesystem.exists(spark, f"{location}/stages"):
        return from_pipeline_model(spark, PipelineModel.load(location), "imported")
    raise ModelError(f"No saved model found at {location}")


def save_model(spark: SparkSession, model: FraudModel, location: str) -> None:
    """Save ``model`` as the latest version at ``location``, keeping older versions for rollback."""
    versions = _list_version_dirs(spark, location)
    next_version = (
        int(versions[-1].removeprefix(_VERSION_PREFIX)) + 1 if versions else 1
    )
    version_dir = f"{location}/{_VERSION_PREFIX}{next_version:06d}"
    trees = [
        (tree.tree_id, model.name, [node._asdict() for node in tree.nodes])
        for tree in model.trees
    ]
    tables = {
        "fraud_models": [(model.name, *astuple(model.encoding))],
        "model_trees": trees,
    }
    for table_name, rows in tables.items():
        df = create_small_df(spark, rows, SCHEMAS[table_name]).coalesce(1)
        df.write.mode("overwrite").parquet(table_path(version_dir, table_name))
    filesystem.commit_folder(spark, version_dir)


def read_catalog(spark: SparkSession, catalog: str, *names: str) -> list[FraudModel]:
    """Read the named models in the given order, or all models sorted by name."""
    node_fields = (f"nodes.{field}" for field in Node._fields)
    trees_df = _read_catalog_table(spark, catalog, "model_trees", names)
    trees = defaultdict(list)
    for name, tree_id, *fields in trees_df.select(
        "model_name", "tree_id", *node_fields
    ).collect():
        trees[name].append(Tree(tree_id, tuple(map(Node, *fields))))
    encodings = read_encodings(spark, catalog, *names)
    requested = names or sorted(encodings)
    if missing := [
        name for name in requested if name not in encodings or name not in trees
    ]:
        raise ModelError(f"No complete model named {', '.join(missing)} in {catalog}")
    return [
        FraudModel(name, encodings[name], tuple(sorted(trees[name])))
        for name in requested
    ]


def read_encodings(
    spark: SparkSession, catalog: str, *names: str
) -> dict[str, Encoding]:
    """Read the labels and feature ranges of the named models (default: all), skipping the trees."""
    rows = _read_catalog_table(spark, catalog, "fraud_models", names).collect()
    return {name: Encoding(*map(tuple, fields)) for name, *fields in rows}


def _read_catalog_table(
    spark: SparkSession, catalog: str, table_name: str, model_names: tuple[str, ...]
) -> DataFrame:
    if not filesystem.exists(spark, table_path(catalog, table_name)):
        raise ModelError(f"No model catalog found at {catalog}")
    df = read_table(spark, catalog, table_name)
    return df.filter(col("model_name").isin(*model_names)) if model_names else df


def _list_version_dirs(spark: SparkSession, location: str) -> list[str]:
    committed_dirs = filesystem.list_committed_folders(spark, location)
    return [
        dir_name for dir_name in committed_dirs if dir_name.startswith(_VERSION_PREFIX)
    ]
