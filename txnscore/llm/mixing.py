"""Mixes sources to target weights by Poisson resampling, using only built-in Spark functions.

A source's *rate* is the expected number of copies per document needed to reach its target weight.
Each document's hash is mapped to a Poisson count with that mean by inverse transform sampling, the
document is exploded by its count, and all copies are shuffled together. Texts are read once and
shuffled once, never by source. For a given seed, the output and its order are deterministic under
any partitioning.

Edge cases: a null source is a separate source. Null or negative sizes are imputed with the source's
mean. A source with zero total size has no target share, and its rate is ``epochs``. Rows with a null
id are sampled by their text, which may be null, empty or of any length. Duplicate rows each get the
same number of copies. Empty input gives empty output, and other columns pass through.
"""

from collections.abc import Mapping
from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    expr,
    get,
    isnull,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from txnscore.errors import SettingsError
from txnscore.frames import literal_array, lookup_index, get_shuffle_partitions
from txnscore.functions.draws import DEFAULT_SEED, uniform_draw
from txnscore.llm.rows import unpack_row
from txnscore.operators.joins import lookup_join
from txnscore.workspace import materialize_with_size

# By default, a source's weight is its size to this power: 1 is proportional and 0 is uniform.
SIZE_EXPONENT = 0.5

# Maximum number of copies of one document that a task writes.
_COPIES_PER_RUN = 256


def compute_repetition_rates(
    docs_df: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    size_exponent: float = SIZE_EXPONENT,
    epochs: float = 1.0,
    size_column: str = "n_chars",
) -> DataFrame:
    """Compute the ``size``, ``target_share`` and ``rate`` of each ``source``.

    Shares are measured in units of ``size_column``. Weights are normalized over the sources
    present, and sources without a weight are dropped. The mix is ``epochs`` times the total size
    of the remaining sources.
    """
    if not all(0 <= value < inf for value in [epochs, *(weights or {}).values()]):
        raise SettingsError("Weights and epochs must be finite and not negative")
    valid_size = when(col(size_column) >= 0, col(size_column))
    sources_df = docs_df.groupBy(col("source").cast("string").alias("source")).agg(
        coalesce(avg(valid_size) * count("*"), lit(0.0)).alias("size")
    )
    if weights is None:
        sources_df = sources_df.withColumn("weight", F.pow("size", lit(size_exponent)))
    else:
        sources_df = sources_df.withColumn("weight", _source_weight(weights)).filter(
            "weight > 0"
        )
    sources_df = materialize_with_size(
        sources_df.withColumn("weight", expr("if(size > 0, weight, 0D)"))
    ).frame
    total_size, total_weight = sources_df.agg(F.sum("size"), F.sum("weight")).first()
    share = col("weight") / (total_weight or 1.0)
    rate = epochs * coalesce(
        try_divide(share * (total_size or 0.0), col("size")), lit(1.0)
    )
    return sources_df.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def replicate(
    docs_df: DataFrame, rates_df: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Resample documents at the ``rate`` of their ``source``, globally sorted by ``position``.

    ``copy_no`` numbers the copies of a document from 1, and ``position`` lies between 0 and 1.
    """
    cdfs = materialize_with_size(_build_poisson_cdfs(rates_df))
    num_partitions = get_shuffle_partitions(docs_df)
    doc_hash = xxhash64("doc_id", when(col("doc_id").isNull(), col("text")))
    # Use positional aliases instead of a struct: Spark 4.1 fails to prune a struct exploded twice.
    aliases = [f"column_{i}" for i in range(len(docs_df.columns))]
    keyed_df = docs_df.select("*", _source_join_key(), doc_hash).toDF(
        *aliases, "source_key", "identity"
    )
    sampled_df = (
        lookup_join(keyed_df, cdfs, ["source_key"], "inner")
        .withColumn("draw", uniform_draw("copies", seed, "identity"))
        .selectExpr(
            *aliases, "identity", "fewest + size(filter(cdf, p -> p <= draw)) AS copies"
        )
        .filter("copies > 0")
    )
    copy_numbers_sql = "sequence(1L, copies)"
    if not cdfs.frame.filter(f"fewest + size(cdf) > {_COPIES_PER_RUN}").isEmpty():
        runs_df = sampled_df.selectExpr(
            "*", f"explode(sequence(1L, copies, {_COPIES_PER_RUN}L)) AS run"
        )
        sampled_df = runs_df.repartition(num_partitions, "identity", "run")
        copy_numbers_sql = f"sequence(run, least(run + {_COPIES_PER_RUN - 1}, copies))"
    row = struct(
        *(col(column).alias(name) for column, name in zip(aliases, docs_df.columns))
    )
    shuffled_df = (
        sampled_df.selectExpr(
            *aliases, "identity", f"explode({copy_numbers_sql}) AS copy_no"
        )
        .withColumn("identity", xxhash64("identity", "copy_no"))
        .select(
            *aliases,
            "copy_no",
            uniform_draw("order", seed, "identity").alias("position"),
        )
        # Positions are uniform, so equal ranges are balanced without the sampling pass of a sort.
        .repartitionById(num_partitions, (col("position") * num_partitions).cast("int"))
        .sortWithinPartitions("position")
        .withColumn("row", row)
    )
    return unpack_row(shuffled_df, copy_no=col("copy_no"), position=col("position"))


def _build_poisson_cdfs(rates_df: DataFrame) -> DataFrame:
    """Build a truncated Poisson ``cdf`` for each source, starting at the count ``fewest``.

    The truncated tails have less probability than the resolution of a uniform draw. Terms are
    computed relative to the first one, since exp(-rate) underflows for large rates.
    """
    source_window = Window.partitionBy("source_key")
    cumulative_window = source_window.orderBy("count")
    log_ratio = expr("if(count = fewest, 0D, ln(rate / count))")
    return (
        rates_df.filter("rate > 0")
        .select(
            _source_join_key(),
            "rate",
            expr("greatest(floor(rate - 9 * sqrt(rate)), 0) fewest"),
        )
        .selectExpr(
            "*", "explode(sequence(fewest, ceil(rate + 9 * sqrt(rate)) + 20)) AS count"
        )
        .withColumn("term", exp(F.sum(log_ratio).over(cumulative_window)))
        .withColumn(
            "p",
            F.sum("term").over(cumulative_window) / F.sum("term").over(source_window),
        )
        .groupBy("source_key", "fewest")
        .agg(sort_array(collect_list("p")).alias("cdf"))
    )


def _source_weight(weights: Mapping[str | None, float]) -> Column:
    names = [name for name in weights if name is not None]
    weight_array = literal_array(map(weights.get, names), "double")
    weight = get(weight_array, lookup_index(names, col("source")))
    return when(isnull("source"), float(weights.get(None, 0))).otherwise(weight)


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("name")).alias("source_key")
