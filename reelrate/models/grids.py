"""Executor-side processing of a user block for a family of additive models with a grid of user effects.

The user effects are computed for a small batch of users and consumed immediately, one model at a time. A task
outputs only partial aggregates: one row per level of a later effect, or per group of scored rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from reelrate.operators.packs import (
    Block,
    Run,
    SharedSums,
    as_arrays,
    as_matrix,
    factorize_groups,
    lookup_indices,
    split_by_user,
)

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# One entry per effect: the stage name and the model's index among that stage's members.
type Model = tuple[tuple[str, int], ...]


class Stage(NamedTuple):
    """The effects fitted for one ``key``.

    Each member has a prefix model in ``before`` and a penalty. ``inputs`` lists the stages of those prefix models.
    """

    key: str
    before: list[Model]
    penalties: list[float]
    inputs: list[str]


class Grid(NamedTuple):
    """The ``stages`` of a model family, keyed by name.

    Stages in ``unstored`` are not materialized. Every other stage's table is passed to a block under the stage name.
    """

    mean: float
    label: str
    stages: dict[str, Stage]
    unstored: list[str]

    def user_sums(self, block: Block) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield each user's row count and per-member residual totals for every unstored stage, in order."""
        tables = self._tables(block, self.stored_inputs([]))
        values = self._values(tables)
        for batch in split_by_user(self._located(block.table("rows"), tables)):
            yield batch.ids, self._sum_users(
                batch, _EncodedRows.of(batch, self.stages, values), True
            )

    def level_sums(
        self, shared: SharedSums, stage_names: Sequence[str], block: Block
    ) -> Iterator[pa.Table]:
        """Yield each level's row count and per-member residual totals by stage, with the other stages' keys null."""
        train = block.table("rows")
        tables = self._tables(block, self.stored_inputs(stage_names))
        indexed = self._located(train, tables)
        levels = {}
        sums = {}
        for name in stage_names:
            encoded = (
                train[self.stages[name].key]
                .combine_chunks()
                .dictionary_encode(null_encoding="encode")
            )
            indexed, levels[name] = (
                indexed.append_column(name, encoded.indices),
                encoded.dictionary,
            )
            # An extra trailing bin collects the rows that are missing an upstream effect.
            sums[name] = np.zeros(
                (1 + len(self.stages[name].before), len(levels[name]) + 1)
            )
        for batch, rows in self._fitted(indexed, tables, shared):
            for name, (counts, *totals) in sums.items():
                bins = np.where(
                    rows.know(self.stages[name].inputs),
                    batch.column(name),
                    len(counts) - 1,
                ).astype(np.intp)
                counts += np.bincount(bins, minlength=len(counts))
                for model_idx, residuals in rows.residuals(self.stages[name].before):
                    totals[model_idx] += np.bincount(bins, residuals, len(counts))
        for name, stage_sums in sums.items():
            seen_idx = np.flatnonzero(stage_sums[0, :-1])
            keys = {
                self.stages[other].key: pa.nulls(len(seen_idx), levels[other].type)
                for other in stage_names
            }
            keys[self.stages[name].key] = levels[name].take(seen_idx)
            aggregates = {
                "_n": stage_sums[0, seen_idx].astype(np.int64),
                "_totals": as_arrays(stage_sums[1:, seen_idx].T),
            }
            yield pa.table(
                keys | {"_stage": pa.repeat(name, len(seen_idx))} | aggregates
            )

    def errors(
        self,
        shared: SharedSums,
        models: Sequence[Model],
        join_keys: Mapping[str, str],
        by: Sequence[str],
        block: Block,
    ) -> Iterator[pa.Table]:
        """Yield the size of each group in the "test" table, with each model's scored row count and squared error.

        ``join_keys`` maps every stored stage to the test column that holds its key.
        """
        if not len(test := block.table("test")):
            return
        keys, group_ids = factorize_groups(test, by)
        n_rows = np.bincount(group_ids)
        tables = self._tables(block, join_keys)
        train = self._located(
            block.table("rows"), {name: tables[name] for name in self.stored_inputs([])}
        )
        test = self._located(
            test, tables, {**join_keys, "user_id": "_user"}
        ).append_column("group", pa.array(group_ids))
        combined = pa.concat_tables([test, train], promote_options="default")
        combined = pa.table(
            [
                combined["user_id"],
                *(column.fill_null(-1) for column in combined.columns[1:]),
            ],
            combined.column_names,
        )
        counts = np.zeros((len(models), len(n_rows)), np.int64)
        squared_errors = np.zeros((len(models), len(n_rows)))
        for batch, rows in self._fitted(combined, tables, shared):
            test_idx = np.flatnonzero(batch.column("group") >= 0)
            rows = rows.take(test_idx)
            groups = batch.column("group")[test_idx]
            bin_cache = {}
            for model_idx, residuals in rows.residuals(models):
                if (
                    required_stages := tuple(name for name, _ in models[model_idx])
                ) not in bin_cache:
                    bins = np.where(rows.know(required_stages), groups, len(n_rows))
                    bin_cache[required_stages] = (
                        bins,
                        np.bincount(bins, minlength=len(n_rows) + 1)[:-1],
                    )
                bins, n_scored = bin_cache[required_stages]
                counts[model_idx] += n_scored
                squared_errors[model_idx] += np.bincount(
                    bins, residuals * residuals, len(n_rows) + 1
                )[:-1]
        yield pa.table(
            keys
            | {
                "n_rows": n_rows,
                "n_scored": as_arrays(counts.T),
                "squared": as_arrays(squared_errors.T),
            }
        )

    def stored_inputs(self, stage_names: Iterable[str]) -> list[str]:
        """Return the stored stages that the user effects and the given stages depend on."""
        return sorted(
            {
                dep
                for name in [*self.unstored, *stage_names]
                for dep in self.stages[name].inputs
            }
            - {*self.unstored}
        )

    @staticmethod
    def _tables(block: Block, stage_names: Iterable[str]) -> dict[str, pa.Table]:
        return {name: block.table(name) for name in stage_names}

    def _located(
        self,
        rows: pa.Table,
        tables: Mapping[str, pa.Table],
        join_keys: Mapping[str, str] | None = None,
    ) -> pa.Table:
        """Return each row's user id, mean-centred label, and index into each of the tables."""
        join_keys = join_keys or {name: self.stages[name].key for name in tables} | {
            "user_id": "user_id"
        }
        indices = {
            name: lookup_indices(rows[join_keys[name]], table[self.stages[name].key])
            for name, table in tables.items()
        }
        centred = rows[self.label].to_numpy().astype(float) - self.mean
        return pa.table(
            {"user_id": rows[join_keys["user_id"]], "centred": centred} | indices
        )

    def _values(self, tables: Mapping[str, pa.Table]) -> dict[str, np.ndarray]:
        """Convert each table to a matrix with a row of effects per member, or the counts and totals of a first effect.

        The last column is padding, so that unmatched rows can use index -1.
        """
        values = {}
        for name, table in tables.items():
            stage = self.stages[name]
            if not stage.inputs:
                vectors = [
                    table[f"{name}_{column}"].to_numpy() for column in ("n", "total")
                ]
            elif len(stage.before) == 1:
                vectors = [table[f"{name}_effects"].to_numpy()]
            else:
                vectors = as_matrix(table[f"{name}_effects"], len(stage.before)).T
            values[name] = np.ones((len(vectors), len(table) + 1))
            values[name][:, :-1] = vectors
        return values

    def _sum_users(
        self, batch: Run, rows: _EncodedRows, is_train: np.ndarray | bool
    ) -> np.ndarray:
        sums = []
        for stage in map(self.stages.get, self.unstored):
            valid_mask = (
                rows.know(stage.inputs)
                & is_train
                & batch.rows["user_id"].is_valid().to_numpy()
            )
            weights = None if valid_mask.all() else valid_mask.astype(float)
            totals = [None] * len(stage.before)
            for model_idx, residuals in rows.residuals(stage.before):
                totals[model_idx] = batch.total(
                    residuals if weights is None else residuals * weights
                )
            sums += [batch.total(valid_mask), *totals]
        return np.array(sums)

    def _fitted(
        self, indexed: pa.Table, tables: Mapping[str, pa.Table], shared: SharedSums
    ) -> Iterator[tuple[Run, _EncodedRows]]:
        """Yield user batches with the unstored stages fitted. Rows with a group are test rows, excluded from the fit."""
        values = self._values(tables)
        for batch in split_by_user(indexed):
            rows = _EncodedRows.of(batch, self.stages, values)
            is_train = "group" not in indexed.column_names or batch.column("group") < 0
            sums = shared.complete(batch.ids, self._sum_users(batch, rows, is_train))
            for name in self.unstored:
                penalties = np.array(self.stages[name].penalties)
                (counts,), totals, sums = np.split(sums, [1, 1 + len(penalties)])
                rows.values[name] = totals / (
                    np.maximum(counts, 1) + penalties[:, None]
                )
                rows.found[name] = np.where(
                    counts[batch.owners] > 0, batch.owners, -1
                ).astype(np.intp)
            yield batch, rows


class _EncodedRows(NamedTuple):
    """Mean-centred labels, with each row's index into the ``values`` of every stage (-1 if unmatched)."""

    centred: np.ndarray
    found: dict[str, np.ndarray]
    values: dict[str, np.ndarray]
    stages: Mapping[str, Stage]

    @classmethod
    def of(
        cls, batch: Run, stages: Mapping[str, Stage], values: Mapping[str, np.ndarray]
    ) -> _EncodedRows:
        indices = {name: batch.column(name).astype(np.intp) for name in values}
        return cls(batch.column("centred"), indices, dict(values), stages)

    def take(self, row_idx: np.ndarray) -> _EncodedRows:
        return self._replace(
            centred=self.centred[row_idx],
            found={name: idx[row_idx] for name, idx in self.found.items()},
        )

    def know(self, stage_names: Iterable[str]) -> np.ndarray:
        """Return a mask of the rows that have an effect in all of the given stages."""
        return np.all(
            [
                np.ones(len(self.centred), bool),
                *(self.found[name] >= 0 for name in stage_names),
            ],
            axis=0,
        )

    def residuals(self, models: Sequence[Model]) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each model's index and residuals, reusing intermediate results for models with a common prefix."""
        first_stages = {model[0][0] for model in models if model}
        sums = {
            name: self.values[name].take(self.found[name], axis=1)
            for name in first_stages
        }
        cache = {(): self.centred}
        for model_idx, model in sorted(enumerate(models), key=itemgetter(1)):
            cache = {
                prefix: residuals
                for prefix, residuals in cache.items()
                if prefix == model[: len(prefix)]
            }
            for depth in range(len(cache) - 1, len(model)):
                name, member_idx = model[depth]
                if depth:
                    effects = self.values[name][member_idx].take(self.found[name])
                else:
                    effects = sums[name][1] / (
                        sums[name][0] + self.stages[name].penalties[member_idx]
                    )
                cache[model[: depth + 1]] = np.subtract(
                    cache[model[:depth]], effects, out=effects
                )
            yield model_idx, cache[model]
