"""Predefined queries that apply each operator to a full table in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    expr,
    length,
    lower,
    lpad,
    regexp_extract,
    sha1,
)

from txnscore.llm import bpe, warc
from txnscore.llm.embedding_dedup import find_near_duplicate_vectors
from txnscore.llm.mixing import compute_repetition_rates, replicate
from txnscore.llm.quality import fit_quality_model, score_quality
from txnscore.llm.simhash import near_duplicate_groups
from txnscore.llm.substring_dedup import remove_repeated_passages
from txnscore.llm.tables import read_table
from txnscore.llm.top_k import nearest_by_inner_product
from txnscore.llm.url_reputation import (
    Rule,
    host_reputation,
    classify_urls,
    extract_path,
)
from txnscore.llm.vocabulary import load_vocabulary
from txnscore.operators.joins import lookup_join
from txnscore.workspace import generate_scratch_path, materialize_with_size

# Allow and block rules that override a host's reputation.
URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

# 1-in-N sampling intervals for query vectors and for documents held out from training.
_QUERY_STRIDE = 100
_NUM_FOLDS = 5


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and read back each payload's size, digest and record type."""
    archive_path = generate_scratch_path(spark, "archive")
    warc.write_archive(read_table(spark, data_dir, "pages"), archive_path)
    return warc.read_archive(spark, archive_path).select(
        "page_id",
        length("payload").cast("bigint").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of both results."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    decoded_df = bpe.round_trip(docs_df, load_vocabulary())
    return bpe.with_digests(decoded_df).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten other vectors by inner product for each id that is a multiple of 100."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return nearest_by_inner_product(
        vectors_df.filter(col("vec_id") % _QUERY_STRIDE == 0), vectors_df
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    docs_df = read_table(spark, data_dir, "documents")
    return replicate(docs_df, compute_repetition_rates(docs_df))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its cluster, and whether to keep it."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    clusters_df = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return clusters_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by rule, falling back to its host's reputation.

    A page's URL path ends with a document id, and that document's label is the page's outcome.
    """
    pages_df = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels_df = read_table(spark, data_dir, "labels").filter("quality IN (0, 1)")
    doc_labels = materialize_with_size(
        labels_df.groupBy("doc_id").agg(expr("min(quality) = 1 AS good"))
    )
    doc_id = regexp_extract(extract_path(col("url")), r"/(\d+)(/|\.\w+)?$", 1).try_cast(
        "bigint"
    )
    outcomes_df = lookup_join(
        pages_df.withColumn("doc_id", doc_id), doc_labels, ["doc_id"]
    )
    return classify_urls(pages_df, host_reputation(outcomes_df), URL_RULES)


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages of 50+ words from each document and report their spans."""
    deduplicated_df = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated_df.withColumn("n_chars", col("n_chars") - col("removed_chars"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a fifth of the documents from training."""
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % _NUM_FOLDS == 0
    scored_df = score_quality(
        docs_df, fit_quality_model(docs_df, labels_df.filter(~held_out))
    )
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")
