"""Parquet tables of a corpus directory, each stored at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from txnscore.sources.tables import table_path

COLUMNS = {
    # Plain-text documents; n_chars is the length of the text.
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    # Binary (0 or 1) labels for a subset of the documents.
    "labels": ("doc_id", "quality", "toxic"),
    # Raw crawled web pages.
    "pages": ("page_id", "url", "html"),
    # Float embedding vectors.
    "embeddings": ("vec_id", "embedding"),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, selecting the columns listed in ``COLUMNS``."""
    return spark.read.parquet(table_path(data_dir, name)).select(*COLUMNS[name])
