"""From raw documents to a shuffled, tokenized training mix.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. Its
output is materialized as Parquet and read back as the next stage's ``docs``, so losing an executor
recomputes at most part of one stage. All stages but the last return the ``documents`` columns.

Edge cases: every stage accepts nulls in any column, empty and very long texts, duplicate rows and
empty tables, handling them as documented by its operator. Extra columns are ignored.

Usage: ``spark-submit corpus_pipeline.py FOLDER OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from txnscore.llm import bpe
from txnscore.llm.execution import shuffles_released
from txnscore.llm.mixing import compute_repetition_rates, replicate
from txnscore.llm.quality import fit_quality_model, score_quality
from txnscore.llm.simhash import without_near_duplicates
from txnscore.llm.substring_dedup import remove_repeated_passages
from txnscore.llm.tables import COLUMNS, read_table
from txnscore.llm.vocabulary import load_vocabulary
from txnscore.workspace import materialize

DOCUMENT_COLUMNS = COLUMNS["documents"]


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled data in ``sf_dir``."""
    training_tables = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    scored = score_quality(
        docs.select(*DOCUMENT_COLUMNS), fit_quality_model(*training_tables)
    )
    return scored.filter("predicted = 1").select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the document with the smallest id in each cluster."""
    return without_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of duplicate passages and drop documents this leaves blank."""
    cleaned = remove_repeated_passages(docs.select(*DOCUMENT_COLUMNS))
    is_unchanged = col("removed_chars") == 0
    return (
        cleaned.filter(is_unchanged | col("text").rlike(r"\S"))
        .withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length("text"))
        )
        .select(*DOCUMENT_COLUMNS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return replicate(docs, compute_repetition_rates(docs)).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids, plus digests of the ids and the decoded text."""
    decoded = bpe.round_trip(docs.select(*DOCUMENT_COLUMNS), load_vocabulary())
    return bpe.with_digests(decoded).drop("text", "decoded")


STAGES = [
    ("quality_classifier", drop_poor_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", drop_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    with shuffles_released(spark):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("folder", help="holds the tables documents and labels")
    parser.add_argument("output", help="new Parquet table")
    options = parser.parse_args()
    session = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(session, options.folder).write.parquet(options.output)
