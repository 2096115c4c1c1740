"""Tests that sampling a large table bounds the rows counted per task without changing the result."""

from collections import Counter

import pytest

from reelrate.operators.lookup import FactTable
from reelrate.operators.sampling import assign_stratified_folds
from tests.wide_votes import make_wide_ratings
from tests.work import measured

ROWS_PER_TASK = 5000


@pytest.mark.parametrize(
    ("key", "value"),
    [
        pytest.param("nullif(id % 5000, 5)", "id % 45000", id="even"),
        pytest.param(
            "if(id % 3 = 2, id % 5000, NULL)",
            "if(id % 3 = 0, -1, id % 45000)",
            id="crowded",
        ),
    ],
)
def test_duplicate_counting_bounds_rows_per_task(
    at_scale, tmp_path, monkeypatch, key, value
):
    monkeypatch.setattr(
        "reelrate.operators.lookup._COUNTED_PER_TASK", ROWS_PER_TASK, raising=False
    )
    df = at_scale.range(90_000, numPartitions=6).selectExpr(
        f"{key} AS k", f"({value}) / 2 AS v"
    )
    with measured(at_scale, tmp_path / "log") as metrics:
        actual = FactTable(df).count_copies("n").collect()
    assert Counter(actual) == Counter(
        (*row, n) for row, n in Counter(df.collect()).items()
    )
    assert max(map(max, metrics.received.values())) < 2 * ROWS_PER_TASK
    assert metrics.shuffled.total() < 1.05 * 90_000


def test_fold_assignment_is_independent_of_task_count(at_scale, monkeypatch):
    df = make_wide_ratings(at_scale)[0].drop("slot")
    expected = Counter(assign_stratified_folds(df, "rating", 5, 1).collect())
    monkeypatch.setattr("reelrate.operators.lookup._COUNTED_PER_TASK", 400)
    assert Counter(assign_stratified_folds(df, "rating", 5, 1).collect()) == expected
