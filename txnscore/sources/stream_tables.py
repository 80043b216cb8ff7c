"""Parquet tables written in numbered batches by a streaming query or a recurring job.

Each batch has its own subdirectory, which becomes visible and immutable once committed. Replaying
a batch after a crash therefore neither duplicates rows nor temporarily hides them. Each table has
a single writer and is tied to that writer's checkpoint.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, lit, row_number
from pyspark.sql.streaming import DataStreamWriter

from txnscore import filesystem
from txnscore.errors import MissingInputError
from txnscore.frames import create_small_df
from txnscore.operators.joins import lookup_join
from txnscore.workspace import materialize_with_size

# Compaction interval in batches. Compaction limits the number of directories a reader opens.
SNAPSHOT_EVERY = 50

# The ``block`` partition that holds all compacted batches within a lookup table bucket.
_COMPACTED = "closed"


def create_parquet_writer(df: DataFrame, path: str) -> DataStreamWriter:
    """Return Spark's built-in exactly-once Parquet writer for a single append-only output."""
    return df.writeStream.format("parquet").option("path", path)


def _is_compaction_batch(batch_id: int) -> bool:
    return (batch_id + 1) % SNAPSHOT_EVERY == 0


@dataclass(frozen=True)
class _BatchedTable:
    path: str

    def batch_ids(self, spark: SparkSession) -> list[int]:
        """Return the committed batch IDs in order."""
        committed_dirs = filesystem.list_committed_folders(spark, self.path)
        return [int(dir_name.partition("=")[2]) for dir_name in committed_dirs]

    def _write(self, df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        batch_dir = self._folder(batch_id)
        if filesystem.is_committed(spark, batch_dir):
            # Force evaluation: a stateful query only commits its state if the batch is computed.
            df.write.format("noop").mode("append").save()
        else:
            df.write.mode("overwrite").parquet(batch_dir)
            filesystem.commit_folder(spark, batch_dir)

    def _batches(self, spark: SparkSession, batch_ids: Sequence[int]) -> DataFrame:
        if not batch_ids:
            raise MissingInputError(f"No table found at {self.path}")
        return spark.read.option("basePath", self.path).parquet(
            *map(self._folder, batch_ids)
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id:012d}"


@dataclass(frozen=True)
class AppendTable(_BatchedTable):
    """An append-only table. Always use ``read``, since compacted batches duplicate earlier ones."""

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch of rows."""
        if _is_compaction_batch(batch_id):
            previous = self._batches(
                df.sparkSession, range(batch_id - SNAPSHOT_EVERY + 1, batch_id)
            )
            df = previous.drop("batch_id").unionByName(df, allowMissingColumns=True)
        self._write(df, batch_id)

    def read(self, spark: SparkSession, schema_if_new: str | None = None) -> DataFrame:
        """Read all committed rows. A new table reads as empty if ``schema_if_new`` is given."""
        batch_ids = self.batch_ids(spark)
        if schema_if_new and not batch_ids:
            return create_small_df(spark, [], schema_if_new)
        compacted = list(filter(_is_compaction_batch, batch_ids))
        uncompacted = [
            batch_id
            for batch_id in batch_ids
            if batch_id > max(compacted[-1:], default=-1)
        ]
        return self._batches(spark, compacted + uncompacted).drop("batch_id")


@dataclass(frozen=True)
class KeyedTable(_BatchedTable):
    """A merge-on-read table with one current row per key.

    Each batch stores only changed rows, so write cost scales with change volume rather than table
    size. Reads merge the latest snapshot with subsequent changes.
    """

    keys: Sequence[str]

    def writer(self, aggregated_df: DataFrame) -> DataStreamWriter:
        """Return a writer that upserts a streaming aggregation grouped by this table's keys."""
        return aggregated_df.writeStream.outputMode("update").foreachBatch(self.upsert)

    def next_batch_id(self, spark: SparkSession) -> int:
        """Return the next batch ID, which equals the number of committed batches."""
        return max(self.batch_ids(spark), default=-1) + 1

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert a batch of rows. Keys must be unique within the batch."""
        if batch_id and batch_id % SNAPSHOT_EVERY == 0:
            previous_ids = range(batch_id - SNAPSHOT_EVERY, batch_id)
            latest = changes.withColumn("batch_id", lit(batch_id))
            changes = self._newest(
                self._batches(latest.sparkSession, previous_ids).unionByName(latest)
            )
        self._write(changes, batch_id)

    def read(
        self,
        spark: SparkSession,
        schema_if_new: str | None = None,
        before: int | None = None,
    ) -> DataFrame:
        """Read the latest row per key, optionally limited to batch IDs below ``before``."""
        last_id = (self.next_batch_id(spark) if before is None else before) - 1
        if schema_if_new and last_id < 0:
            return create_small_df(spark, [], schema_if_new)
        active_ids = range(max(last_id - last_id % SNAPSHOT_EVERY, 0), last_id + 1)
        versions = self._batches(spark, active_ids)
        return (
            versions.drop("batch_id")
            if len(active_ids) == 1
            else self._newest(versions)
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        row_num = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("batch_id"))
        )
        return (
            versions.withColumn("age", row_num)
            .filter("age = 1")
            .drop("age", "batch_id")
        )


@dataclass(frozen=True)
class LookupTable:
    """A table of rows that later batches look up by key.

    Unlike a state store, it does not pin a key to a single task. Rows are partitioned into buckets
    by ``shelf``, a SQL expression over the keys, and a lookup reads only the buckets it needs.
    The last batch of each block compacts the block's small files, which are then no longer read,
    so each row is written at most twice.
    """

    path: str
    keys: Sequence[str]
    shelf: str

    def remember(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch of rows, overwriting any output from a previous attempt at that batch."""
        block = str(batch_id // SNAPSHOT_EVERY)
        if _is_compaction_batch(batch_id):
            df = df.unionByName(self._read(["*"], [block], df, batch_id))
            block = _COMPACTED
        partition_cols = {
            "shelf": expr(self.shelf),
            "block": lit(block),
            "batch_id": lit(batch_id),
        }
        writer = (
            df.withColumns(partition_cols)
            .hint("rebalance", "shelf")
            .write.partitionBy(*partition_cols)
        )
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            self.path
        )

    def recall(
        self, keys_df: DataFrame, template: DataFrame, before: int, scratch_dir: str
    ) -> DataFrame:
        """Look up rows by key in batches below ``before``, returning ``template``'s columns."""
        if not before:
            return template.limit(0)
        keys = materialize_with_size(keys_df.select(*self.keys).distinct(), scratch_dir)
        buckets = [
            bucket
            for (bucket,) in keys.frame.selectExpr(self.shelf).distinct().collect()
        ]
        history = self._read(
            buckets, [_COMPACTED, before // SNAPSHOT_EVERY], template, before
        )
        return lookup_join(history, keys, self.keys, "inner").select(template.columns)

    def with_earlier(self, df: DataFrame, batch_id: int, scratch_dir: str) -> DataFrame:
        """Store a batch and union it with its keys' history. ``is_new`` marks the batch's rows."""
        history = self.recall(df, df, batch_id, scratch_dir).withColumn(
            "is_new", lit(False)
        )
        self.remember(df, batch_id)
        return df.withColumn("is_new", lit(True)).unionByName(history)

    def _read(
        self, buckets: Sequence, blocks: Sequence, template: DataFrame, before: int
    ) -> DataFrame:
        spark = template.sparkSession
        partitions = product(buckets, blocks)
        paths = (
            f"{self.path}/shelf={bucket}/block={block}" for bucket, block in partitions
        )
        if not (existing := [path for path in paths if filesystem.exists(spark, path)]):
            return template.limit(0)
        reader = spark.read.schema(template.schema).option("basePath", self.path)
        return (
            reader.parquet(*existing)
            .filter(col("batch_id") < before)
            .select(template.columns)
        )
