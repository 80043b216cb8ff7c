"""Tests that corpus queries with a SQL definition return the same results as that SQL."""

import pytest

from tests.llm.corpus import make_vectors_df
from tests.llm.test_embedding_dedup import make_near_duplicate_vectors
from tests.sql_comparison import assert_matches_sql
from txnscore.frames import create_small_df
from txnscore.llm import queries
from txnscore.plans.definitions import SqlDefinitions

SQL_DEFINED_QUERIES = (
    queries.warc_round_trip,
    queries.top_inner_products,
    queries.embedding_duplicates,
)


@pytest.fixture(scope="module")
def copies_dir(spark, tmp_path_factory) -> str:
    """Create a corpus directory with duplicates and nulls, which the sample data lacks."""
    data_dir = tmp_path_factory.mktemp("copies")
    vectors = [
        None,
        [float("nan")] * 16,
        [0.0] * 16,
        *make_near_duplicate_vectors(16)[:320].tolist(),
    ]
    make_vectors_df(spark, list(enumerate(vectors))).write.parquet(
        f"{data_dir}/embeddings.parquet"
    )
    pages = [(n, None, "é" * (499 + n % 3) if n else None) for n in range(20)]
    pages_df = create_small_df(spark, pages, "page_id bigint, url string, html string")
    pages_df.write.parquet(f"{data_dir}/pages.parquet")
    return str(data_dir)


@pytest.mark.parametrize("data", ["small_dir", "copies_dir"])
@pytest.mark.parametrize("query", SQL_DEFINED_QUERIES, ids=lambda query: query.__name__)
def test_query_matches_sql_definition(spark, request, query, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(
        query(spark, data_dir), SqlDefinitions()[query.__name__], data_dir
    )
