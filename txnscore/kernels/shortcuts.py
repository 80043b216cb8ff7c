"""Partition-local graph traversal that reduces the number of iterations in a graph job.

Local results are valid for the whole graph regardless of how the edges are partitioned. Spark
merges the results of all tasks and iterates until convergence; see ``operators.graph``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Approximate limit on the edge data that a task processes at a time.
CHUNK_BYTES = 32 * 1024 * 1024

_UNREACHED = np.iinfo(np.int64).max


def lowest_ranked_contacts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the lowest-ranked member of each account's local connected component.

    Input edges have the columns ``a``, ``b``, ``a_rank`` and ``b_rank``.
    """
    for edges in _iter_chunks(batches):
        accounts, a, b = _factorize_names(edges["a"], edges["b"])
        ranks = np.empty(len(accounts), dtype=np.int64)
        ranks[a], ranks[b] = edges["a_rank"].to_numpy(), edges["b_rank"].to_numpy()
        rank_order = np.argsort(ranks)
        positions = np.argsort(rank_order)
        roots = rank_order[
            connected_components(len(accounts), positions[a], positions[b])[positions]
        ]
        yield pa.record_batch(
            {"account": accounts, "contact": accounts.take(roots), "rank": ranks[roots]}
        )


def onward_arrivals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each account whose earliest arrival step improves, with the new step as ``offer``.

    Input edges have the columns ``account``, ``leave_by``, ``receiver`` and ``step``. Traversal
    starts at accounts with a non-null ``first_step`` and follows only time-respecting paths.
    """
    for edges in _iter_chunks(batches):
        if edges["first_step"].null_count == len(edges):
            continue
        accounts, sender, receiver = _factorize_names(
            edges["account"], edges["receiver"]
        )
        leave_by, step = (
            edges[name].to_numpy().astype(np.int64) for name in ("leave_by", "step")
        )
        initial_arrival = np.full(len(accounts), _UNREACHED)
        initial_arrival[sender] = (
            edges["first_step"].cast(pa.int64()).fill_null(_UNREACHED).to_numpy()
        )

        sender_order = np.argsort(sender)
        out_degree = np.bincount(sender, minlength=len(accounts))
        end_offsets = out_degree.cumsum()
        arrival = initial_arrival.copy()
        frontier = np.flatnonzero(initial_arrival < _UNREACHED)
        while len(frontier):
            out_edges = sender_order[
                ranges(end_offsets[frontier], out_degree[frontier])
            ]
            feasible_edges = out_edges[
                arrival[sender[out_edges]] <= leave_by[out_edges]
            ]
            improving_edges = feasible_edges[
                step[feasible_edges] < arrival[receiver[feasible_edges]]
            ]
            np.minimum.at(arrival, receiver[improving_edges], step[improving_edges])
            frontier = np.unique(receiver[improving_edges])

        updated = np.flatnonzero(arrival < initial_arrival)
        candidate_steps = arrival[updated].astype(np.int32)
        yield pa.record_batch(
            {"account": accounts.take(updated), "offer": candidate_steps}
        )


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= CHUNK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _factorize_names(
    a: pa.ChunkedArray, b: pa.ChunkedArray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode two columns, returning the shared dictionary and each column's indices."""
    encoded = pa.concat_arrays(a.chunks + b.chunks).dictionary_encode()
    indices = encoded.indices.to_numpy().astype(np.int64)
    return encoded.dictionary, indices[: len(a)], indices[len(a) :]


def connected_components(node_count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node id in its component, given edges ``(a, b)``."""
    labels = np.arange(node_count)
    while len(a):
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(labels, next_labels := labels[labels]):
            labels = next_labels
        crosses_components = labels[a] != labels[b]
        a = labels[a[crosses_components]]
        b = labels[b[crosses_components]]
    return labels


def ranges(ends: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[end - length, end)`` for each end and length pair."""
    return np.repeat(ends - lengths.cumsum(), lengths) + np.arange(lengths.sum())
