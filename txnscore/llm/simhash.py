"""SimHash near-duplicate detection, using pigeonhole blocking for exact Hamming distance search.

Two fingerprints that differ in at most d bits must match on at least one of d + 1 blocks. Distinct
fingerprints are joined on equal blocks, and only those candidates have their distance verified
(Manku et al., WWW 2007). Clustering reads the texts once and never shuffles them.

Edge cases: null, empty or blank text has fingerprint zero and is matched like any other. Long texts
are never truncated. Duplicate rows and null or duplicate ids are handled by
``rows.assign_row_keys``. Empty input gives empty output, and other columns do not affect clustering.
"""

from functools import partial
from itertools import combinations
from math import comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, explode

from txnscore.errors import SettingsError
from txnscore.frames import literal_array
from txnscore.llm.execution import with_kernel_column
from txnscore.llm.kernels import fingerprints
from txnscore.llm.linking import compare_in_tiles, find_connected_components
from txnscore.llm.rows import assign_row_keys, sanitize_text
from txnscore.operators.joins import lookup_join
from txnscore.workspace import materialize_with_size

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TILE_ROWS = 4096

_BITS = 64

# Finer blocks increase shuffle volume, which pays off once the expected bucket size exceeds this.
_MAX_EXPECTED_BUCKET_ROWS = 256
_MAX_JOIN_KEYS = 128


def with_fingerprints(
    docs_df: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add the 64-bit SimHash ``fingerprint`` of ``text``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Each shingle of
    ``shingle_words`` words (or the whole text, if shorter) is hashed with XXH64. Each fingerprint
    bit is a majority vote over those hashes, and a tie gives 0.
    """
    kernel = partial(fingerprints.simhashes, shingle_words=shingle_words)
    return with_kernel_column(docs_df, "fingerprint", "bigint", kernel, sanitize_text())


def near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each ``doc_id`` with its ``fingerprint`` and ``component_id``.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest id in the connected component.
    """
    return _cluster_by_fingerprint(
        assign_row_keys(docs_df, "doc_id", "text"),
        shingle_words,
        max_distance,
        tile_rows,
    ).select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all its columns."""
    keyed_df = assign_row_keys(docs_df, "doc_id", "text")
    clusters_df = _cluster_by_fingerprint(
        keyed_df, shingle_words, max_distance, TILE_ROWS
    )
    duplicates = materialize_with_size(
        clusters_df.filter("key != component_id").select("key", "component_id")
    )
    return (
        lookup_join(keyed_df, duplicates, ["key"])
        .filter("component_id IS NULL")
        .select("row.*")
    )


def block_masks(max_distance: int, fingerprint_count: int) -> list[int]:
    """Return bit masks such that fingerprints within ``max_distance`` match under at least one.

    These are the ``max_distance + 1`` blocks, as long as a single block is selective enough.
    Otherwise the bits are split into n more blocks, and each mask combines n + 1 of them. The
    choice does not affect which matches are found.
    """
    if not 0 <= max_distance < _BITS:
        raise SettingsError(f"The bit distance must be from 0 to {_BITS - 1}")
    num_blocks = max_distance + 1
    while (
        fingerprint_count
        > _MAX_EXPECTED_BUCKET_ROWS * 2 ** (_BITS * (1 - max_distance / num_blocks))
        and comb(num_blocks + 1, max_distance) <= _MAX_JOIN_KEYS
    ):
        num_blocks += 1
    boundaries = [1 << (_BITS * block // num_blocks) for block in range(num_blocks + 1)]
    blocks = [high - low for low, high in zip(boundaries, boundaries[1:])]
    return [sum(subset) for subset in combinations(blocks, num_blocks - max_distance)]


def _cluster_by_fingerprint(
    keyed_df: DataFrame, shingle_words: int, max_distance: int, tile_rows: int
) -> DataFrame:
    """Cluster rows, collapsing equal fingerprints into one node identified by their smallest key."""
    texts_df = keyed_df.select("key", "row.doc_id", "row.text")
    doc_fingerprints = materialize_with_size(
        with_fingerprints(texts_df, shingle_words).drop("text")
    )
    nodes = materialize_with_size(
        doc_fingerprints.frame.groupBy("fingerprint").agg(
            F.min("key").alias("node"), count("*").alias("copies")
        )
    )
    signed_masks = [
        mask - (mask >> 63 << 64) for mask in block_masks(max_distance, nodes.row_count)
    ]
    bucketed_df = nodes.frame.withColumn(
        "mask", explode(literal_array(signed_masks, "bigint"))
    ).selectExpr("xxhash64(mask, fingerprint & mask) AS bucket", "node", "fingerprint")
    verify_candidates = partial(fingerprints.close_links, max_distance=max_distance)
    edges_df = compare_in_tiles(
        bucketed_df, tile_rows, verify_candidates, "a bigint, b bigint"
    )
    component_lookup = materialize_with_size(
        nodes.frame.join(find_connected_components(edges_df), "node", "left")
        .filter("copies > 1 OR component_id != node")
        .selectExpr("fingerprint", "coalesce(component_id, node) AS component_id")
    )
    return lookup_join(
        doc_fingerprints.frame,
        component_lookup,
        ["fingerprint"],
        keys_as_in=doc_fingerprints,
    ).withColumn("component_id", coalesce("component_id", "key"))
