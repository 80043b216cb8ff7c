"""Check that each query with a SQL definition matches it on typical, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.builders import get_physical_plan
from tests.sql_comparison import assert_matches_sql
from txnscore.operators.joins import BROADCAST_LIMIT_SETTING
from txnscore.plans.definitions import SqlDefinitions
from txnscore.plans.listing import all_queries

DEFINITIONS = SqlDefinitions()
QUERIES = {name: query for name, query in all_queries().items() if name in DEFINITIONS}

# Session config for each data directory fixture. Broadcast joins are disabled for the edge-case
# data so that it uses the same join strategies as large tables.
CASES = {
    "small_dir": {},
    "awkward_dir": {
        BROADCAST_LIMIT_SETTING: -1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.session.timeZone": "Pacific/Auckland",
    },
    "empty_dir": {},
}


def compare(spark, name: str, data_dir: str, settings: dict) -> None:
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    result_df = QUERIES[name](session, data_dir)
    for forbidden_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert forbidden_operator not in get_physical_plan(result_df)
    assert_matches_sql(result_df, DEFINITIONS[name], data_dir)


@pytest.fixture(scope="module", params=QUERIES)
def comparisons(spark, request) -> Iterator[dict[str, Future]]:
    """Run one query's SQL comparisons concurrently, since each alone leaves most cores idle."""
    name = request.param
    get_fixture = request.getfixturevalue
    with ThreadPoolExecutor() as pool:
        yield {
            dataset: pool.submit(
                compare, spark, name, get_fixture(dataset), CASES[dataset]
            )
            for dataset in CASES
        }


@pytest.mark.parametrize("data", CASES)
def test_query_matches_sql_definition(comparisons, data):
    comparisons[data].result()
