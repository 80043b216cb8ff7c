"""Substring deduplication across a corpus using content-defined chunking.

1. Texts are split into chunks of a few words by a gear rolling hash. Each *window* of ``min_words``
   words maps to one chunk inside it, and equal windows map to equal chunks (see ``kernels.gear``).
2. Chunks are deduplicated by digest: the first occurrence, by id and then position, is the
   original. If a chunk occurs only once, all of its windows are unique.
3. A duplicate chunk with the same context as its original is removed along with that context.
4. Where the contexts differ, e.g. at passage boundaries, each window is compared by its own digest.

A word is therefore removed if and only if it lies in a previously seen window. Common phrases never
combine into a false match, regardless of corpus size. Map-side aggregation and a salted join handle
digest skew, so a passage may appear in any fraction of the documents. Words are compared by their
bytes, ignoring the whitespace between them, and duplicates within a document are also removed.

Edge cases: null, empty and short texts are unchanged, and long texts are never truncated. Duplicate
rows and null or duplicate ids are handled by ``rows.assign_row_keys``. Empty input gives an empty
result, and other columns pass through.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    min_by,
    size,
    struct,
    when,
)

from txnscore.errors import SettingsError
from txnscore.llm.execution import map_batches, shuffles_released, with_kernel_column
from txnscore.llm.kernels import gear
from txnscore.llm.rows import assign_row_keys, sanitize_text, unpack_row
from txnscore.operators.joins import salted_join
from txnscore.workspace import (
    Stored,
    materialize_with_size,
    temporary_folder,
    materialize,
)

MIN_WORDS = 50

_CHUNK_SCHEMA = "digest bigint, context bigint, key bigint, start int, windows int"
_WINDOW_SCHEMA = "digest bigint, window bigint, key bigint, start int"
_SPANS_TYPE = "array<struct<start bigint, length bigint>>"


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove duplicate passages from ``text``, keeping documents even if they become empty.

    ``removed_spans`` holds the zero-based ``start`` and the ``length`` of each removed span, in
    characters of the original text. ``removed_chars`` is their total length.
    """
    keyed_docs = assign_row_keys(docs, "doc_id", "text")
    spark = docs.sparkSession
    texts = keyed_docs.select("key", "row.text")
    with temporary_folder(spark, "chunks") as temp_dir, shuffles_released(spark):
        chunks = materialize_with_size(
            content_defined_chunks(texts, min_words), temp_dir
        )
        candidates = materialize(_find_candidate_chunks(chunks, temp_dir))
    first_windows = _first_occurrence_windows(
        candidates.filter("in_doubt"), texts, min_words
    )
    removals = _collect_chunks_per_doc(candidates, "start", "windows").join(
        first_windows, "key", "left"
    )

    # Both joins on texts use identical columns, so Spark reuses a single shuffle.
    metadata = keyed_docs.withColumn("row", col("row").withField("text", lit("")))
    deduplicated = with_kernel_column(
        texts.join(metadata, "key").join(removals, "key", "left"),
        "cut",
        f"struct<text string, spans {_SPANS_TYPE}>",
        partial(gear.cut_repeats, min_words=min_words),
        when(col("chunks").isNotNull(), sanitize_text()),
        col("chunks"),
        col("firsts"),
    )
    spans = coalesce("cut.spans", array().cast(_SPANS_TYPE))
    return unpack_row(
        deduplicated,
        text=when(size(spans) > 0, col("cut.text")).otherwise(col("text")),
        removed_chars=aggregate(
            spans["length"], lit(0).cast("bigint"), lambda acc, x: acc + x
        ),
        removed_spans=spans,
    )


def content_defined_chunks(texts: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Split (``key``, ``text``) rows into chunks small enough to detect ``min_words`` passages."""
    if min_words < gear.MIN_WINDOW_WORDS:
        raise SettingsError(
            f"A passage must have at least {gear.MIN_WINDOW_WORDS} words"
        )
    kernel = partial(gear.chunk_texts, min_words=min_words)
    return map_batches(texts.withColumn("text", sanitize_text()), kernel, _CHUNK_SCHEMA)


def _find_candidate_chunks(chunks: Stored, temp_dir: str) -> DataFrame:
    """Return chunks whose windows are all duplicates or need individual checks (``in_doubt``).

    An original is included for comparison if the same chunk also occurs in a different context.
    """
    originals = materialize(
        chunks.frame.groupBy("digest")
        .agg(
            expr("min(struct(key, start, context)) AS original"),
            expr("min(context) != max(context) AS varies"),
            expr("count(*) AS copies"),
        )
        .filter("copies > 1"),
        temp_dir,
    )
    return (
        salted_join(chunks.frame, originals, ["digest"], "inner", keys_as_in=chunks)
        .withColumn("is_later", expr("key != original.key OR start != original.start"))
        .withColumn(
            "in_doubt", expr("if(is_later, context != original.context, varies)")
        )
        .filter("is_later OR in_doubt")
        .select("key", "start", "windows", "digest", "in_doubt")
    )


def _first_occurrence_windows(
    chunks: DataFrame, texts: DataFrame, min_words: int
) -> DataFrame:
    """Return, per ``key``, the start offsets of the chunks' windows that are first occurrences."""
    candidate_texts = texts.join(
        _collect_chunks_per_doc(chunks, "start", "windows", "digest"), "key"
    )
    kernel = partial(gear.single_windows, min_words=min_words)
    return (
        map_batches(
            candidate_texts.withColumn("text", sanitize_text()), kernel, _WINDOW_SCHEMA
        )
        .groupBy("digest", "window")
        .agg(F.min("key").alias("key"), min_by("start", "key").alias("start"))
        .groupBy("key")
        .agg(collect_list("start").alias("firsts"))
    )


def _collect_chunks_per_doc(chunks: DataFrame, *columns: str) -> DataFrame:
    """Collect each document's ``chunks`` into an array, bounded in size by its word count."""
    return chunks.groupBy("key").agg(collect_list(struct(*columns)).alias("chunks"))
