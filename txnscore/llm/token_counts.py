"""Incremental token counts that are updated after edits without re-encoding whole documents.

Each document has a segment tree over its pre-tokens in the ``token_tree`` column, which can be
persisted with it. An edit is located through the tree, only overlapping or adjacent leaves are
re-encoded, and their ancestors' sums are updated. The count always matches encoding the edited text
from scratch. No shuffle is needed unless the edits come from a separate table.

Edge cases: a null text is treated as empty and stays null until an edit adds content. Long texts
are never truncated. Every row gets its own result, including duplicates, and other columns pass
through. Empty input gives an empty result.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, expr, sort_array, struct

from txnscore.llm.execution import with_kernel_column
from txnscore.llm.kernels import segment_tree
from txnscore.llm.rows import sanitize_text, unpack_row, pack_row
from txnscore.llm.vocabulary import Vocabulary
from txnscore.operators.joins import lookup_join
from txnscore.workspace import materialize_with_size

EDITS_TYPE = "array<struct<start bigint, length bigint, replacement string>>"

_TREE_TYPE = "struct<chars array<int>, tokens array<int>>"
_EDITED_TYPE = f"struct<text string, tree {_TREE_TYPE}, reencoded_chars bigint>"


def with_token_trees(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each ``text`` once and add the ``token_tree`` and ``n_tokens`` columns."""
    kernel = partial(segment_tree.build_trees, encoder=vocabulary.encoder)
    trees = with_kernel_column(docs, "token_tree", _TREE_TYPE, kernel, sanitize_text())
    return trees.withColumn("n_tokens", _total_tokens(col("token_tree")))


def apply_edits(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply each row's ``edits`` to ``text``, ``token_tree`` and ``n_tokens``.

    An edit replaces ``length`` characters at ``start``, a zero-based offset into the original text,
    with ``replacement``. Edits at the same offset keep their order. Any part of an edit that is out
    of bounds or overlaps an earlier edit deletes nothing. A null length is treated as 0, a null
    replacement as empty, and an edit with a null start is ignored.

    The result drops ``edits`` and adds ``reencoded_chars``, the number of characters re-encoded.
    The trees must have been built from the same texts and vocabulary.
    """
    kernel = partial(segment_tree.edit_texts, encoder=vocabulary.encoder)
    inputs = (
        sanitize_text("row.text"),
        col("row.token_tree"),
        col("row.edits").cast(EDITS_TYPE),
    )
    edited = with_kernel_column(
        docs.select(pack_row()), "edited", _EDITED_TYPE, kernel, *inputs
    )
    return unpack_row(
        edited,
        text=expr("if(row.text IS NULL, nullif(edited.text, ''), edited.text)"),
        token_tree=col("edited.tree"),
        n_tokens=_total_tokens(col("edited.tree")),
        reencoded_chars=col("edited.reencoded_chars"),
    ).drop("edits")


def with_logged_edits(docs: DataFrame, edit_log: DataFrame) -> DataFrame:
    """Add ``edits`` from an edit log (``doc_id``, ``start``, ``length``, ``replacement``).

    Edits are deduplicated, and those at the same offset are ordered by length and replacement.
    Edits with a null ``doc_id`` are dropped.
    """
    edit = struct("start", "length", "replacement")
    edits = (
        edit_log.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(collect_set(edit).alias("edits"))
    )
    joined = lookup_join(
        docs.select("doc_id", pack_row()), materialize_with_size(edits), ["doc_id"]
    )
    return unpack_row(joined, edits=sort_array("edits"))


def _total_tokens(tree: Column) -> Column:
    return tree["tokens"][1].cast("bigint")
