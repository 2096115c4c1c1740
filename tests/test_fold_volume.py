"""Tests that cross-validation shuffle and write volume grows at most linearly with row count, on synthetic ratings."""

import numpy as np
import pytest

from reelrate.models.slots import SlotModels, kfold_training_slots
from reelrate.models.tuning import cross_validate
from tests.wide_votes import out_of_fold_residuals, make_wide_ratings
from tests.work import measured


def test_bytes_per_rating_do_not_grow_with_input_size(at_scale, tmp_path, monkeypatch):
    monkeypatch.setattr("reelrate.models.slots.ROWS_PER_BLOCK", 50_000)

    def measure_bytes_per_rating(partitions_per_core: int) -> float:
        n_rows = 50_000 * partitions_per_core * at_scale.sparkContext.defaultParallelism
        id_exprs = (
            "xxhash64(id div 20) AS user_id",
            f"xxhash64(pmod(xxhash64(id), {n_rows // 70})) AS movie_id",
        )
        ratings = at_scale.range(n_rows).selectExpr(
            *id_exprs, "pmod(hash(id), 10) / 2 AS rating"
        )
        with measured(at_scale, tmp_path / str(partitions_per_core)) as metrics:
            assert cross_validate(ratings, 5, [1.0]).first().n_scored == n_rows
        return (metrics.bytes_shuffled + metrics.bytes_written) / n_rows

    assert measure_bytes_per_rating(4) < 1.1 * measure_bytes_per_rating(1)


def test_multi_partition_blocks_match_separate_fits(at_scale, monkeypatch):
    monkeypatch.setattr("reelrate.models.slots.ROWS_PER_BLOCK", 200)
    monkeypatch.setattr("reelrate.operators.blocks._PARTS_PER_BLOCK", 2)
    df, pdf = make_wide_ratings(
        at_scale, n_rows=800 * at_scale.sparkContext.defaultParallelism
    )
    df = df.withColumn("rating", df.rating / 3)
    pdf = pdf.assign(rating=pdf.rating / 3)
    actual = (
        SlotModels(df, kfold_training_slots(3), [2.0], errors_only=True)
        .errors()
        .first()
    )
    residuals = out_of_fold_residuals(pdf, pdf.slot, 2.0)
    assert actual == (
        2.0,
        len(residuals),
        residuals.count(),
        pytest.approx(np.sqrt((residuals**2).mean()), 1e-12),
    )


def test_ratings_with_null_movie_id_contribute_only_to_means(spark):
    df = spark.range(4).selectExpr(
        "id AS user_id",
        "bigint(NULL) AS movie_id",
        "id / 2 AS rating",
        "id % 2 AS slot",
    )
    models = SlotModels(df, kfold_training_slots(2), [1.0], errors_only=True)
    assert (models.n_ratings, models.means) == ([2, 2], [1.0, 0.5])
    assert models.errors().collect() == [(1.0, 0, 0, None)]
