"""Check the deterministic corpus queries against their reference SQL."""

from __future__ import annotations

import pytest

from reelrate.llm import queries
from tests.compare import assert_same_table, run_sql, get_reference_sql


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.embedding_near_duplicates,
        queries.nearest_sign_codes,
        queries.repeat_removal,
        queries.text_near_duplicates,
        queries.vector_compression,
    ],
)
def test_query_matches_reference_sql(spark, small_dir, query):
    assert_same_table(
        query(spark, small_dir).toArrow(), run_sql(get_reference_sql(query), small_dir)
    )
