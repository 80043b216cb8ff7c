"""Byte-pair encoding and decoding that matches the output of the ``tokenizers`` library.

Merges operate on contiguous rank arrays; see ``kernels.rank_array``. Encoding and decoding are
row-wise and need no shuffle, so they also work on streaming DataFrames.

Edge cases: null or empty text has no tokens, and a null or empty list decodes to an empty string.
Texts and words are never truncated. Merges of equal rank are applied leftmost first.
Duplicate rows are preserved, and other columns pass through.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, sha2, size

from txnscore.llm.execution import with_kernel_column
from txnscore.llm.rows import sanitize_text, unpack_row, pack_row
from txnscore.llm.vocabulary import Vocabulary


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode ``text`` as ``token_ids``. Special tokens are recognized but never added."""
    return with_kernel_column(
        docs, "token_ids", "array<int>", vocabulary.encoder.encode, sanitize_text()
    )


def decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, skipping null and unknown ids."""
    ids = col("token_ids").try_cast("array<int>")
    return with_kernel_column(docs, "decoded", "string", vocabulary.decoder.decode, ids)


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and then decode, using one Python worker per task instead of two."""
    encoder, decoder = vocabulary

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encoder.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, decoder.decode(ids)], ["ids", "decoded"]
        )

    packed_df = docs.select(pack_row())
    result_type = "struct<ids array<int>, decoded string>"
    packed_df = with_kernel_column(
        packed_df, "both", result_type, encode_and_decode, sanitize_text("row.text")
    )
    return unpack_row(packed_df, token_ids=col("both.ids"), decoded=col("both.decoded"))


def with_digests(decoded_df: DataFrame) -> DataFrame:
    """Add ``n_tokens`` and SHA-256 digests of the space-separated ids and the decoded text."""
    ids = array_join(col("token_ids").cast("array<string>"), " ")
    return decoded_df.withColumns(
        {
            "n_tokens": size("token_ids").cast("bigint"),
            "ids_sha256": sha2(ids, 256),
            "decoded_sha256": sha2("decoded", 256),
        }
    )
