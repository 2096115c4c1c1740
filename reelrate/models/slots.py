"""Out-of-sample scoring of every rating with a movie and user bias model.

Rows are split into slots, such as folds or years, and each slot gets a model trained on a subset
of the others. All models are fitted in two passes, the first of which aggregates the totals per movie.
Ratings are stored in packed user blocks, whose parts share one copy of those totals. In the second pass, each task
fits all effects for a small batch of users and scores their rows immediately, so memory use doesn't scale with
the number of users times the number of models.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelrate.functions.numbers import to_sql_double_array
from reelrate.operators.blocks import ROWS_PER_BLOCK, UserBlocks, block_size
from reelrate.operators.lookup import Dimension
from reelrate.operators.packs import (
    Block,
    KeySums,
    PackedBlocks,
    Run,
    SharedSums,
    as_arrays,
    factorize_groups,
    lookup_indices,
    split_by_user,
)
from reelrate.operators.sums import aggregate_sums
from reelrate.storage.scratch import ScratchSpace, materialize

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A part has several times as many movies as users, so for block sizing a slot's movie totals count as this many effects.
_MOVIE_TOTALS = 12


class SlotModels:
    """One bias model per slot ``s`` and penalty, trained on the slots in ``train_slots[s]``.

    ``rows`` must have a non-null ``rating`` and a ``slot`` from 0 to ``len(train_slots) - 1``.
    ``n_ratings[s]`` and ``means[s]`` are the training row count and mean rating for slot ``s``. With ``errors_only``,
    rows are stored only in packed form and in fewer blocks, so ``blocks`` can't be reused to fit other models
    and :meth:`decomposed` is unavailable.
    """

    def __init__(
        self,
        rows: DataFrame,
        train_slots: Sequence[Sequence[int]],
        penalties: Sequence[float],
        errors_only: bool = False,
    ) -> None:
        self.penalties = penalties
        self._errors_only = errors_only
        slots = range(len(train_slots))
        scratch = ScratchSpace(rows.sparkSession)
        n_rows, self.n_ratings, self.means = _training_totals(rows, train_slots)
        size = min(ROWS_PER_BLOCK, block_size(len(slots) * _MOVIE_TOTALS))
        if errors_only:
            self.blocks = UserBlocks.in_parts(rows, scratch, n_rows, size)
        else:
            self.blocks = UserBlocks.of(rows, scratch, size)
        self._packed = PackedBlocks(
            self.blocks, self.blocks.rows.filter("movie_id IS NOT NULL")
        )
        movie_sums = self._packed.add_up(
            "movie_id", 2 * len(slots), partial(_sums_by_slot, len(slots))
        )
        train_mask = np.array(
            [[slot in model_slots for slot in slots] for model_slots in train_slots]
        )
        self._grid = _SlotSolver(
            train_mask,
            np.array([mean or 0.0 for mean in self.means]),
            list(map(float, penalties)),
            movie_sums,
        )
        self._shared = self._packed.shared_sums(self._grid.user_sums)

    def decomposed(
        self, penalty: float, catalogue: Dimension | None = None
    ) -> DataFrame:
        """Return the rows with the ``mean``, effects and training counts from their slot's model (null if unseen).

        If ``catalogue`` is given, its movie columns are joined within each block, without shuffling the rows.
        """
        if self._errors_only:
            raise ValueError("these models were fitted for their errors only")
        tables = {}
        fields = self.blocks.rows.drop("_block").schema.fields
        if catalogue is not None:
            tables["catalogue"], fields = (
                catalogue,
                fields + catalogue.rows.drop("movie_id").schema.fields,
            )
        terms_ddl = "movie_effect DOUBLE, movie_ratings BIGINT, user_effect DOUBLE, user_ratings BIGINT"
        decompose = partial(
            self._grid.terms,
            self._shared,
            self.penalties.index(penalty),
            catalogue is not None,
        )
        rows = self._packed.map(
            decompose,
            f"{StructType(fields).toNullable().toDDL()}, {terms_ddl}",
            **tables,
        )
        return rows.withColumn(
            "mean", F.expr(f"{to_sql_double_array(self.means)}[slot]")
        )

    def errors(self, by: Sequence[str] = ()) -> DataFrame:
        """Return ``(*by, penalty, n_rows, n_scored, rmse)``.

        A row is scored only if both its movie and its user appear in its model's training data.
        """
        fields = self.blocks.rows.select(
            *by, F.lit(0).cast("long").alias("n_rows")
        ).schema.toNullable()
        schema = f"{fields.toDDL()}, n_scored BIGINT, squared ARRAY<DOUBLE>"
        partial_sums = self._packed.map(
            partial(self._grid.errors, self._shared, list(by)), schema
        )
        counts = {name: f"sum({name})" for name in ("n_rows", "n_scored")}
        squared_errors = [
            ("squared[", penalty_idx, "]") for penalty_idx in range(len(self.penalties))
        ]
        errors = (
            aggregate_sums(partial_sums, by, "squared", squared_errors, also=counts)
            .selectExpr(
                "*",
                f"posexplode({to_sql_double_array(self.penalties)}) AS (position, penalty)",
            )
            .fillna(0, list(counts))
            .selectExpr(
                *by,
                "penalty",
                *counts,
                "sqrt(try_divide(get(squared, position), n_scored)) AS rmse",
            )
        )
        return materialize(errors)


class _SlotSolver(NamedTuple):
    """Executor-side fitting and scoring of a block. ``trains[model, slot]`` is true if the model trains on the slot."""

    trains: np.ndarray
    means: np.ndarray
    penalties: list[float]
    movies: KeySums

    def user_sums(self, block: Block) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield, per model and user, the training count followed by each penalty's residual sum after movie effects."""
        for part in block.parts:
            yield from (
                (run.ids, sums)
                for run, _, _, sums in self._runs(block, block.table("rows", part))
            )

    def terms(
        self, shared: SharedSums, penalty_idx: int, has_catalogue: bool, block: Block
    ) -> Iterator[pa.Table]:
        """Yield the rows with their effects and training counts for the penalty at ``penalty_idx``."""
        rows = block.table("rows")
        column_names = rows.column_names
        penalty = self.penalties[penalty_idx]
        catalogue = (
            block.table("catalogue")
            if has_catalogue
            else rows.select(["movie_id"]).slice(0, 0)
        )
        catalogue_idx = lookup_indices(rows["movie_id"], catalogue["movie_id"])
        catalogue = catalogue.drop_columns("movie_id").combine_chunks()
        rows = rows.append_column(
            "_listed", pa.array(catalogue_idx, mask=catalogue_idx < 0)
        )
        for run, movie_counts, movie_totals, sums in self._runs(block, rows):
            sums = shared.complete(run.ids, sums)
            slots = run.column("slot")
            columns = {name: run.rows[name] for name in column_names}
            columns |= {
                name: catalogue[name].take(run.rows["_listed"])
                for name in catalogue.column_names
            }
            user_stats = (
                sums[slots, 0, run.owners],
                sums[slots, 1 + penalty_idx, run.owners],
            )
            for term, (counts, totals) in {
                "movie": (movie_counts, movie_totals),
                "user": user_stats,
            }.items():
                columns[f"{term}_effect"] = pa.array(
                    totals / (np.maximum(counts, 1) + penalty), mask=counts == 0
                )
                columns[f"{term}_ratings"] = pa.array(
                    counts.astype(np.int64), mask=counts == 0
                )
            yield pa.table(columns)

    def errors(
        self, shared: SharedSums, by: list[str], block: Block
    ) -> Iterator[pa.Table]:
        """Yield the row count, scored row count and each penalty's sum of squared errors, per part and ``by`` group."""
        return (
            self._errors(shared, by, block, block.table("rows", part))
            for part in block.parts
        )

    def _errors(
        self, shared: SharedSums, by: list[str], block: Block, rows: pa.Table
    ) -> pa.Table:
        keys, group_idx = factorize_groups(rows, by)
        n_rows = np.bincount(group_idx)
        n_scored = np.zeros_like(n_rows)
        sse = np.zeros((len(self.penalties), len(n_rows)))
        for run, counts, totals, sums in self._runs(
            block, rows.append_column("_member", pa.array(group_idx))
        ):
            user_stats = np.concatenate(shared.complete(run.ids, sums), axis=1)
            slots = run.column("slot")
            user_idx = slots * len(run.ids) + run.owners
            scored = np.flatnonzero((counts > 0) & (user_stats[0, user_idx] > 0))
            centred = (run.column("rating") - self.means[slots])[scored]
            user_idx, counts, totals, groups = (
                arr[scored] for arr in (user_idx, counts, totals, run.column("_member"))
            )
            n_scored += np.bincount(groups, minlength=len(n_rows))
            user_counts = user_stats[0, user_idx]
            for penalty_sse, penalty, user_totals in zip(
                sse, self.penalties, user_stats[1:], strict=True
            ):
                residuals = (
                    centred
                    - totals / (counts + penalty)
                    - user_totals.take(user_idx) / (user_counts + penalty)
                )
                penalty_sse += np.bincount(groups, residuals * residuals, len(n_rows))
        return pa.table(
            keys | {"n_rows": n_rows, "n_scored": n_scored, "squared": as_arrays(sse.T)}
        )

    def _runs(
        self, block: Block, rows: pa.Table
    ) -> Iterator[tuple[Run, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield ``(run, movie counts, centred movie totals, user sums)`` for each batch of users.

        The movie counts and totals have one entry per row, taken from the model for that row's slot.
        """
        movie_stats, movie_idx = self._movies(block, rows)
        for run in split_by_user(rows.append_column("_movie", pa.array(movie_idx))):
            counts, rating_sums = np.split(
                np.ascontiguousarray(movie_stats[run.column("_movie")].T), 2
            )
            totals = rating_sums - counts * self.means[:, None]
            train_mask = (
                self.trains[:, run.column("slot")]
                & run.rows["user_id"].is_valid().to_numpy()
            )
            sums = np.empty((len(self.means), 1 + len(self.penalties), len(run.ids)))
            for model, mean in enumerate(self.means):
                sums[model, 0] = run.total(train_mask[model])
                centred = run.total((run.column("rating") - mean) * train_mask[model])
                movie_counts = np.maximum(counts[model], 1)
                movie_totals = totals[model] * train_mask[model]
                for position, penalty in enumerate(self.penalties, 1):
                    sums[model, position] = centred - run.total(
                        movie_totals / (movie_counts + penalty)
                    )
            slot_row_idx = run.column("slot"), np.arange(len(run.rows))
            yield run, counts[slot_row_idx], totals[slot_row_idx], sums

    def _movies(self, block: Block, rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return a matrix of training statistics for the movies in ``rows``, and each row's index into it.

        Each matrix row holds one movie's rating count for every model, followed by its rating sum for every model.
        """
        by_slot, movie_idx = self.movies.look_up(block, rows)
        by_model = np.empty(by_slot.shape[::-1])
        for column, (sums, train_mask) in enumerate(
            product(np.split(by_slot, 2), self.trains)
        ):
            by_model[:, column] = sums.sum(axis=0, where=train_mask[:, None])
        return by_model, movie_idx


def _training_totals(rows: DataFrame, train_slots: Sequence[Sequence[int]]) -> Row:
    """Return the total row count, each model's training row count, and each model's mean training rating."""
    by_slot = rows.groupBy("slot").agg(
        F.count("*").alias("n"), F.expr("sum(double(rating)) AS stars")
    )
    counts, sums = (
        [
            F.zeroifnull(F.sum(F.when(F.col("slot").isin(list(slots)), F.col(name))))
            for slots in train_slots
        ]
        for name in ("n", "stars")
    )
    return by_slot.agg(
        F.zeroifnull(F.sum("n")),
        F.array(*counts),
        F.array(*map(F.try_divide, sums, counts)),
    ).first()


def _sums_by_slot(
    n_slots: int, rows: pa.Table, movies: np.ndarray, n_movies: int
) -> np.ndarray:
    """Return a ``(2 * n_slots, n_movies)`` matrix of per-slot rating counts followed by per-slot rating sums."""
    flat_idx = rows["slot"].to_numpy().astype(np.intp) * n_movies + movies
    sums = [
        np.bincount(flat_idx, weights, n_slots * n_movies)
        for weights in (None, rows["rating"].to_numpy())
    ]
    return np.array(sums, float).reshape(2 * n_slots, n_movies)


def kfold_training_slots(n_folds: int) -> list[list[int]]:
    """Return the ``train_slots`` for k-fold cross-validation, where each fold's model trains on all other folds."""
    return [
        [other for other in range(n_folds) if other != fold] for fold in range(n_folds)
    ]
