"""Builders and reference implementations for the corpus tests."""

import os
import random
from functools import cache
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from tokenizers import Tokenizer

from txnscore.frames import create_small_df
from txnscore.llm.vocabulary import DEFAULT_FILE

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row key lane count claims copies node bucket tile side digest vector block fingerprint"
    " component_id runs cut start length identity draw rate cdf site x payload content edited"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words. Texts from different seeds share no long substrings."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def make_texts_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return create_small_df(spark, rows, "doc_id bigint, text string")


def make_vectors_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with ``vec_id`` and ``embedding`` columns."""
    return create_small_df(spark, rows, "vec_id bigint, embedding array<float>")


def add_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names or types could conflict with an operator's internals."""
    columns = {
        name: lit(f"my {name}") for name in [*CONFLICTING_COLUMN_NAMES, *extra_names]
    }
    return df.withColumns(columns | {"odd.name": create_map(lit(1), lit(2))})


def preserves_conflicting_columns(df: DataFrame) -> bool:
    """Return whether ``df`` is non-empty and the ``add_conflicting_columns`` values are intact."""
    rows = df.collect()
    is_unchanged = all(
        row[name] == f"my {name}" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )
    return (
        bool(rows) and is_unchanged and all(row["odd.name"] == {1: 2} for row in rows)
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def reference_connected_components(
    node_ids: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest id in its connected component, using label propagation."""
    labels = {node_id: node_id for node_id in node_ids}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@cache
def library_tokenizer(file_name: str = DEFAULT_FILE) -> Tokenizer:
    """Load a reference tokenizer with the ``tokenizers`` library."""
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file_name))


def reference_token_ids(text: str | None, file_name: str = DEFAULT_FILE) -> list[int]:
    """Return the reference tokenizer's token ids for ``text``."""
    return library_tokenizer(file_name).encode(text or "", add_special_tokens=False).ids
