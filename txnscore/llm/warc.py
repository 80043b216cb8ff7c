"""Web archives (WARC 1.1) as seekable Zstandard bundles, with random access by record id.

An archive is a directory. ``bundles/`` holds the data files, in which records are grouped into
independent frames listed in a footer (see ``kernels.seekable``). ``index/`` is a Parquet table that
maps each record id to its bundle, frame and offset in the frame. Spark commits the index last and
all reads go through it, so orphan files from failed tasks are never read. Tasks access the
directory through PyArrow, which supports local, HDFS, S3 and GCS paths.

Edge cases: null HTML becomes an empty payload. A null URL becomes ``about:blank``, and spaces, tabs
and line breaks in URLs are percent-encoded. A null ``page_id`` sorts lowest. Duplicate rows are
written as identical records. A frame grows to fit an oversized record. Empty input gives an empty
archive, and other columns are not archived.
"""

import re
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    floor,
    format_string,
    length,
    lit,
    md5,
    regexp_replace,
    replace,
    sha1,
    sha2,
    struct,
    when,
)

from txnscore import filesystem
from txnscore.frames import get_shuffle_partitions
from txnscore.llm.execution import map_batches
from txnscore.llm.kernels import seekable
from txnscore.llm.rows import sanitize_text
from txnscore.operators.joins import lookup_join
from txnscore.workspace import materialize_with_size

# Smaller payloads are always written in full, since a revisit record would save very little space.
MIN_REVISIT_BYTES = 1000

# Bytes decompressed per lookup, and the compressed size at which a task rolls over to a new file.
FRAME_BYTES = 256 * 1024
BUNDLE_BYTES = 256 * 1024 * 1024

# Number of consecutive frames assigned to the same read task.
_FRAMES_PER_RUN = 8

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_INDEX_SCHEMA = (
    "record_id string, page_id bigint, record_type string,"
    " offset_in_frame bigint, frame bigint, bundle string"
)


def write_archive(
    pages: DataFrame,
    location: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    frame_bytes: int = FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
) -> None:
    """Write a new archive with one record per page (``page_id``, ``url``, ``html``).

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id gets
    the response record and the others get revisit records. Records are timestamped with
    ``captured_at``, which defaults to the current time.
    """
    captures = _captures(pages)
    originals = materialize_with_size(
        captures.filter(length("payload") >= min_revisit_bytes)
        .select("content", struct("page_id", "record_id", "uri").alias("page"))
        .groupBy("content")
        .agg(F.max("page").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    is_revisit = expr(
        "original.page_id IS NOT NULL AND page_id IS DISTINCT FROM original.page_id"
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = (
        lookup_join(captures, originals, ["content"])
        .withColumn("record_type", when(is_revisit, "revisit").otherwise("response"))
        .select("record_id", "page_id", "record_type", _record(date).alias("record"))
    )
    writer = partial(
        seekable.write_bundles,
        folder=_bundle_folder(pages.sparkSession, location),
        frame_bytes=frame_bytes,
        bundle_bytes=bundle_bytes,
    )
    map_batches(records, writer, _INDEX_SCHEMA).write.parquet(f"{location}/index")


def read_index(spark: SparkSession, location: str) -> DataFrame:
    """Read the index: each record's ids, type, ``bundle``, ``frame`` and ``offset_in_frame``."""
    filesystem.require_input(spark, f"{location}/index", "archive index")
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{location}/index")


def fetch_records(record_ids: DataFrame, location: str) -> DataFrame:
    """Fetch records by ``record_id``, reading only the frames that contain them."""
    index = read_index(record_ids.sparkSession, location)
    return _read_records_at(
        index.join(record_ids.select("record_id").distinct(), "record_id"), location
    )


def read_archive(spark: SparkSession, location: str) -> DataFrame:
    """Read all records with full payloads. A revisit's ``refers_to`` is the original's page id."""
    index = read_index(spark, location)
    responses = _read_records_at(index.filter("record_type = 'response'"), location)
    revisits = materialize_with_size(
        _read_records_at(index.filter("record_type = 'revisit'"), location).drop(
            "payload"
        )
    )
    originals = materialize_with_size(
        fetch_records(
            revisits.frame.selectExpr("refers_to_record AS record_id"), location
        )
        .selectExpr("record_id AS refers_to_record", "page_id AS refers_to", "payload")
        .distinct()
    )
    resolved = lookup_join(
        revisits.frame, originals, ["refers_to_record"], keys_as_in=revisits
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def _captures(pages: DataFrame) -> DataFrame:
    """Prepare pages for archiving. Payloads are keyed by SHA-256, as SHA-1 allows collisions."""
    uri = when(sanitize_text("url") == "", "about:blank").otherwise(
        sanitize_text("url")
    )
    for character in " \t\r\n":
        uri = replace(uri, lit(character), lit(quote(character)))
    record_hash = md5(concat_ws(" ", "page_id", "uri", "content"))
    uuid_substitution = (
        r"(.{8})(.{4}).(.{3}).(.{3})(.{12})",
        "<urn:uuid:$1-$2-3$3-8$4-$5>",
    )
    return (
        pages.select(
            col("page_id").cast("bigint").alias("page_id"),
            uri.alias("uri"),
            coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
        )
        .withColumn("content", sha2("payload", 256))
        .withColumn("record_id", regexp_replace(record_hash, *uuid_substitution))
    )


def _record(date: str) -> Column:
    """Serialise a WARC record to bytes. Revisit records have HTTP headers but no payload."""
    is_revisit = col("record_type") == "revisit"
    http_headers = format_string(_HTTP_HEAD, length("payload"))
    body = when(is_revisit, b"").otherwise(col("payload"))
    fields = {
        "WARC-Type": col("record_type"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(date),
        "WARC-Target-URI": col("uri"),
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1("payload")),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("original.record_id")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.uri")),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Page-ID": col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_headers) + length(body),
    }
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    headers = concat_ws("\r\n", lit("WARC/1.1"), *lines, lit(""), http_headers)
    return concat(headers.cast("binary"), body, lit(b"\r\n\r\n"))


def _read_records_at(index_entries: DataFrame, location: str) -> DataFrame:
    """Read the records that the given index entries point to.

    Only the entries are shuffled. The partition count is fixed because each expands to a full page.
    """
    frame_group = floor(col("frame") / _FRAMES_PER_RUN)
    sorted_entries = (
        index_entries.select("bundle", "frame", "offset_in_frame")
        .repartition(get_shuffle_partitions(index_entries), "bundle", frame_group)
        .sortWithinPartitions("bundle", "frame", "offset_in_frame")
    )
    reader = partial(
        seekable.read_records,
        folder=_bundle_folder(index_entries.sparkSession, location),
    )
    return map_batches(
        sorted_entries, reader, "fields map<string, string>, payload binary"
    ).selectExpr(
        "fields['WARC-Record-ID'] AS record_id",
        "fields['WARC-Type'] AS record_type",
        "bigint(fields['Page-ID']) AS page_id",
        "fields['WARC-Target-URI'] AS url",
        "timestamp(fields['WARC-Date']) AS captured_at",
        "fields['WARC-Refers-To'] AS refers_to_record",
        "payload",
    )


def _bundle_folder(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of the bundle directory, with a PyArrow-compatible scheme."""
    file_system, path = filesystem.resolve_path(spark, f"{location}/bundles")
    return re.sub(
        "^s3[an]:", "s3:", file_system.makeQualified(path).toUri().toASCIIString()
    )
