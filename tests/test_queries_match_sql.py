"""Compare each deterministic query with its reference SQL on sample data, and on edge cases with large-scale plans."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from reelrate.commands import find_commands
from tests.compare import assert_same_table, run_sql, get_reference_sql
from tests.conftest import without_shortcuts

QUERIES = {
    name: query for name, query in find_commands().items() if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def folders(small_dir, odd_dir) -> dict[str, str]:
    return {"sample": small_dir, "odd": odd_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since a single query on small tables leaves most cores idle."""

    def run_query(name: str, tables: str) -> pa.Table:
        session = without_shortcuts(spark) if tables == "odd" else spark.newSession()
        return QUERIES[name](session, folders[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(results, folders, name, tables):
    assert_same_table(
        results[name, tables].result(),
        run_sql(get_reference_sql(QUERIES[name]), folders[tables]),
    )
