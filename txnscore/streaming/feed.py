"""Source, checkpoint and trigger configuration for streaming jobs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from txnscore import filesystem
from txnscore.errors import SettingsError
from txnscore.sources.channels import Topic, is_topic, open_channel

Job = Callable[[DataFrame], DataStreamWriter]

# Defaults, applied unless set on the session. They keep state on disk rather than on the heap,
# checkpoint only each batch's changes, skip the read before each write that counts keys, and merge
# a hot key's session windows locally before the shuffle.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming query.

    ``interval`` is a duration such as "10 seconds"; by default, micro-batches run back to back.
    With ``until_drained``, the query stops after processing the input available at startup.
    ``batch_limit`` caps the batch size, in messages for a topic and in files for a directory.
    """

    interval: str = "0 seconds"
    until_drained: bool = False
    batch_limit: int | None = None

    def start(self, writer: DataStreamWriter, progress: str) -> StreamingQuery:
        """Start a query with this trigger, resuming from the checkpoint at ``progress``."""
        writer = writer.option("checkpointLocation", progress)
        if self.until_drained:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(processingTime=self.interval).start()

    def limit_as(self, option_name: str) -> dict[str, int]:
        """Return the batch limit as a source option, or an empty dict if there is no limit."""
        return {option_name: self.batch_limit} if self.batch_limit else {}


AVAILABLE_NOW = TriggerConfig(until_drained=True)


@dataclass(frozen=True)
class Subscription:
    """A job's subscription to a message channel.

    ``first_start`` controls whether the first run skips existing messages. Later runs resume from
    the checkpoint at ``progress``, so messages that arrive between runs are not lost.
    """

    source: str
    progress: str
    first_start: Literal["latest", "earliest"] = "latest"
    pace: TriggerConfig = TriggerConfig()

    def start(self, spark: SparkSession, job: Job, *outputs: str) -> StreamingQuery:
        """Start ``job``, which builds a writer for ``outputs`` from the message stream."""
        validate_output_ownership(spark, self.progress, *outputs)
        channel = open_channel(self.source)
        with _temporary_conf_defaults(spark, _STATE_STORE_CONF):
            if isinstance(channel, Topic):
                limit = self.pace.limit_as("maxOffsetsPerTrigger")
                messages = channel.read_stream(
                    spark, startingOffsets=self.first_start, **limit
                )
            else:
                self._record_first_position(spark, job)
                messages = channel.read_stream(
                    spark, **self.pace.limit_as("maxFilesPerTrigger")
                )
            return self.pace.start(job(messages), self.progress)

    def _record_first_position(self, spark: SparkSession, job: Job) -> None:
        """Emulate ``startingOffsets`` for file sources, since Spark only supports it for Kafka.

        A single run with a filter that matches no files checkpoints the existing files without
        opening them. The marker is written last, so after a crash this step is retried and those
        files are never scored.
        """
        marker_path = f"{self.progress}/_STARTED"
        if filesystem.exists(spark, marker_path):
            return
        if self.first_start == "latest":
            empty_df = (
                open_channel(self.source)
                .read_stream(spark)
                .filter("_metadata.file_size < 0")
            )
            AVAILABLE_NOW.start(job(empty_df), self.progress).awaitTermination()
        filesystem.touch(spark, marker_path)


def validate_output_ownership(
    spark: SparkSession, progress: str, *outputs: str
) -> None:
    """Raise if a new checkpoint is used with an output directory written by another query.

    A new checkpoint restarts batch IDs at 0, so the query would treat the existing batches as its
    own and silently skip or overwrite them.
    """
    if filesystem.exists(spark, f"{progress}/offsets/*"):
        return
    for output in outputs:
        patterns = f"{output}/batch_id=*", f"{output}/_spark_metadata/*"
        if not is_topic(output) and any(
            filesystem.exists(spark, pattern) for pattern in patterns
        ):
            raise SettingsError(
                f"{output} was written with other progress than {progress}"
            )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session config keys.

    A query copies the session config when it starts, so the keys can safely be unset afterwards.
    """
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
