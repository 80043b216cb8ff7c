"""Message channels backed by a Kafka topic, a JSON Lines directory or a Parquet table.

All three return the same envelope (``msg_id``, ``topic_partition``, ``topic_offset``,
``logged_at``, ``payload``) and accept any DataFrame with a ``payload`` column, so jobs are
independent of the channel type.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from txnscore import filesystem
from txnscore.errors import SettingsError
from txnscore.sources.line_files import FILE_STREAM_OPTIONS
from txnscore.sources.tables import SCHEMAS, is_parquet_table

# By default, Spark reads each Kafka partition in a single task regardless of its size.
_TOPIC_READ_DEFAULTS = {"maxRecordsPerPartition": "500000"}


class Channel(ABC):
    """A source and sink for unkeyed messages."""

    format: str

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the channel."""

    @abstractmethod
    def read_stream(self, spark: SparkSession, **options: str | int) -> DataFrame:
        """Read messages as a stream, passing ``options`` to the Spark source."""

    def write(self, messages: DataFrame) -> None:
        """Append a batch of messages."""
        writer = self._outgoing(messages).write.format(self.format).mode("append")
        writer.options(**self.write_options()).save()

    def write_stream(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that appends a stream of messages."""
        writer = self._outgoing(messages).writeStream.format(self.format)
        return writer.options(**self.write_options())

    @abstractmethod
    def write_options(self) -> dict[str, str]:
        """Return the Spark sink options for this channel."""

    @abstractmethod
    def _outgoing(self, messages: DataFrame) -> DataFrame:
        """Convert messages to the sink's schema."""


@dataclass(frozen=True)
class Topic(Channel):
    """A Kafka topic with at-least-once delivery. Requires Spark's Kafka connector."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    format = "kafka"

    def read(self, spark: SparkSession) -> DataFrame:
        return self._incoming(
            spark.read.load(format=self.format, **self.read_options())
        )

    def read_stream(self, spark: SparkSession, **options: str | int) -> DataFrame:
        reader = spark.readStream.format(self.format).options(
            **options | self.read_options()
        )
        return self._incoming(reader.load())

    def read_options(self) -> dict[str, str]:
        """Return the Spark source options for subscribing to this topic."""
        topic_options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
        }
        return {**_TOPIC_READ_DEFAULTS, **self.options, **topic_options}

    def write_options(self) -> dict[str, str]:
        return {
            **self.options,
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
        }

    def _outgoing(self, messages: DataFrame) -> DataFrame:
        return messages.selectExpr("binary(payload) AS value")

    @staticmethod
    def _incoming(records: DataFrame) -> DataFrame:
        return records.selectExpr(
            "shiftleft(bigint(partition), 48) + offset AS msg_id",
            "bigint(partition) AS topic_partition",
            "offset AS topic_offset",
            "timestamp AS logged_at",
            "value AS payload",
        )


@dataclass(frozen=True)
class LinesFolder(Channel):
    """Text files with one message per line. Messages have no offset and use the file's mtime."""

    path: str
    format = "text"

    def read(self, spark: SparkSession) -> DataFrame:
        filesystem.require_input(spark, self.path, "message folder")
        return self._incoming(spark.read.text(self.path))

    def read_stream(self, spark: SparkSession, **options: str | int) -> DataFrame:
        reader = spark.readStream.options(**FILE_STREAM_OPTIONS, **options)
        return self._incoming(reader.text(_as_stream_path(spark, self.path)))

    def write_options(self) -> dict[str, str]:
        return {"path": self.path}

    def _outgoing(self, messages: DataFrame) -> DataFrame:
        # Line breaks are safe to replace: valid JSON only allows them as whitespace between tokens.
        return messages.selectExpr(
            r"replace(replace(string(payload), '\r', ' '), '\n', ' ')"
        )

    @staticmethod
    def _incoming(lines: DataFrame) -> DataFrame:
        return lines.selectExpr(
            "bigint(NULL) AS msg_id",
            "bigint(NULL) AS topic_partition",
            "bigint(NULL) AS topic_offset",
            "_metadata.file_modification_time AS logged_at",
            "binary(value) AS payload",
        )


@dataclass(frozen=True)
class MessageTable(Channel):
    """A Parquet table with a ``payload`` column. Other columns are passed through unchanged."""

    path: str
    format = "parquet"

    def read(self, spark: SparkSession) -> DataFrame:
        filesystem.require_input(spark, self.path, "message table")
        try:
            return spark.read.parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return spark.read.schema(SCHEMAS["raw_transactions"]).parquet(self.path)

    def read_stream(self, spark: SparkSession, **options: str | int) -> DataFrame:
        return read_table_stream(spark, self.path, self.read(spark).schema, **options)

    def write_options(self) -> dict[str, str]:
        return {"path": self.path}

    def _outgoing(self, messages: DataFrame) -> DataFrame:
        return messages.withColumn("payload", col("payload").cast("binary"))


def is_topic(location: str) -> bool:
    """Return whether a location is a Kafka topic rather than a path."""
    return location.startswith("kafka://")


def open_channel(location: str) -> Channel:
    """Return the channel for a location.

    ``kafka://host:9092,other:9092/topic`` is a topic, and a query string adds connector options.
    A path ending in ``.parquet`` is a message table. Any other path is a JSON Lines directory.
    """
    if is_topic(location):
        url = urlsplit(location)
        topic = url.path.strip("/")
        if not url.netloc or not topic:
            raise SettingsError("A topic is written as kafka://host:port/topic")
        return Topic(url.netloc, topic, dict(parse_qsl(url.query)))
    return (
        MessageTable(location) if is_parquet_table(location) else LinesFolder(location)
    )


def read_table_stream(
    spark: SparkSession, path: str, schema: StructType | str, **options: str | int
) -> DataFrame:
    """Read a Parquet table as a stream, picking up new files as they arrive."""
    reader = spark.readStream.schema(schema).options(**FILE_STREAM_OPTIONS, **options)
    return reader.parquet(_as_stream_path(spark, path))


def _as_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a matching glob, since file streams reject plain file paths."""
    filesystem.require_input(spark, path, "input")
    if not filesystem.is_file(spark, path):
        return path
    parent_dir, separator, file_name = path.rpartition("/")
    return f"{parent_dir}{separator}{{{file_name}}}"
