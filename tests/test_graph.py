"""Tests for fraud rings and fund tracing, including graphs split across many small tasks."""

import random
from collections import defaultdict
from itertools import product
from unittest.mock import Mock

import pytest

from tests.builders import history, make_transaction
from txnscore.frames import create_small_df
from txnscore.kernels import shortcuts
from txnscore.operators import graph
from txnscore.operators.graph import (
    connected_components,
    fraud_ring_members,
    trace_fraud_funds,
)


@pytest.fixture
def tiny_chunks(monkeypatch, setting):
    monkeypatch.setattr(shortcuts, "CHUNK_BYTES", 1)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 1)


def make_transfer(sender, receiver, step, is_fraud=0):
    return make_transaction(
        txn_type="TRANSFER",
        name_orig=sender,
        name_dest=receiver,
        step=step,
        is_fraud=is_fraud,
    )


def collect_components(spark, edges):
    components = defaultdict(set)
    for row in connected_components(
        create_small_df(spark, edges, "a string, b string")
    ).collect():
        components[row.component].add(row.account)
    return set(map(frozenset, components.values()))


def reference_components(edges):
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return {component for component in component_by_node.values() if len(component) > 1}


def collect_first_steps(spark, rows):
    return dict(
        trace_fraud_funds(history(spark, rows))
        .select("account_name", "first_step")
        .collect()
    )


def reference_first_steps(rows):
    first_steps, inf = {}, float("inf")
    for _ in rows:
        for row in rows:
            if row["is_fraud"] or first_steps.get(row["name_orig"], inf) <= row["step"]:
                first_steps[row["name_dest"]] = min(
                    row["step"], first_steps.get(row["name_dest"], inf)
                )
    return first_steps


def make_random_edges(count, accounts):
    rng = random.Random(count)
    return [
        (f"C{rng.randrange(accounts)}", f"C{rng.randrange(accounts)}")
        for _ in range(count)
    ]


def test_long_chain_forms_single_fraud_ring(spark):
    rows = [
        make_transfer(f"C{n}", f"C{n + 1}", step=1, is_fraud=1) for n in range(5000)
    ]
    rings = fraud_ring_members(history(spark, rows)).drop("account_name").collect()
    assert rings == [("C0", 5001, 5000, 200_000.0)] * 5001


def test_components_match_reference_on_random_graph(spark):
    edges = make_random_edges(500, accounts=800)
    assert collect_components(spark, edges) == reference_components(edges)


@pytest.mark.usefixtures("tiny_chunks")
def test_components_are_independent_of_edge_partitioning(spark):
    star_edges = [("hub", f"spoke {n}") for n in range(30)]
    edges = [*make_random_edges(50, accounts=70), *star_edges, ("alone", "alone")]
    assert collect_components(spark, edges) == reference_components(edges)


def test_tracing_follows_same_step_transfers_but_not_earlier_ones(spark):
    rows = [
        make_transfer(None, "A", step=10, is_fraud=1),
        make_transfer("A", "B", step=10),
        make_transfer("B", "too early", step=9),
        make_transfer("B", "A", step=11),
        make_transfer("B", "no step", step=None),
        make_transfer("B", "paid", step=12) | {"txn_type": "PAYMENT"},
    ]
    assert sorted(trace_fraud_funds(history(spark, rows)).collect()) == [
        ("A", 10, 1),
        ("B", 10, 0),
    ]


def test_tracing_reaches_end_of_long_path(spark):
    rows = [
        make_transfer(f"C{n}", f"C{n + 1}", step=n // 10, is_fraud=int(n == 0))
        for n in range(5000)
    ]
    assert collect_first_steps(spark, rows) == {
        f"C{n + 1}": n // 10 for n in range(5000)
    }


@pytest.mark.usefixtures("tiny_chunks")
@pytest.mark.parametrize(
    ("lanes", "delays"),
    [("C", [0]), ("C", [0, 1]), ("CD", [0])],
    ids=["plain", "twice", "ladder"],
)
def test_tracing_across_partitions_converges_in_few_iterations(
    spark, monkeypatch, lanes, delays
):
    monkeypatch.setattr(
        graph, "_improved_arrivals", spy := Mock(wraps=graph._improved_arrivals)
    )
    rows = [
        make_transfer(
            f"{sender}{n}", f"{receiver}{n + 1}", n // 10 + delay, is_fraud=int(n == 0)
        )
        for n, sender, receiver, delay in product(range(200), lanes, lanes, delays)
    ]
    expected = {f"{prefix}{n + 1}": n // 10 for n in range(200) for prefix in lanes}
    assert collect_first_steps(spark, rows) == expected
    assert spy.call_count <= 12


@pytest.mark.parametrize("divided", [False, True])
def test_tracing_matches_reference_on_random_graph(spark, request, divided):
    if divided:
        request.getfixturevalue("tiny_chunks")
    rng = random.Random(2)
    rows = [
        make_transfer(
            *edge, step=rng.randrange(-3, 12), is_fraud=int(rng.random() < 0.03)
        )
        for edge in make_random_edges(600, accounts=150)
    ]
    assert collect_first_steps(spark, rows) == reference_first_steps(rows)


@pytest.mark.usefixtures("tiny_chunks")
def test_longer_path_with_earlier_arrival_updates_first_step(spark):
    long_path = [
        make_transfer(f"C{n}", f"C{n + 1}", step=n, is_fraud=int(n == 0))
        for n in range(10)
    ]
    rows = [
        *long_path,
        make_transfer("C1", "C10", step=50),
        make_transfer("C10", "end", step=20),
    ]
    assert collect_first_steps(spark, rows) == reference_first_steps(rows)
