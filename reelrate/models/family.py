"""Fit many additive models over the same ratings at once.

An additive model predicts the training mean plus one effect per key. The effects are fitted once
each, in order: a level's effect is the sum of its rows' residuals from the earlier terms, divided by
its row count plus a penalty. The penalty shrinks the effects of levels with few ratings.

Models with the same key at the same depth share a stage: one aggregation, and one table with an
effect for each model. A grid of any size therefore takes as many passes over the ratings as a single
fit, and does not multiply any shuffle of the ratings. Expressions are generated as SQL strings,
since hundreds of terms take seconds to build from ``Column`` objects.

Models with three or more effects scan the ratings several times, so a large training set is partitioned into
user blocks and never shuffled again. The user effects of a grid are larger than the ratings themselves, so in
that case they are not materialized but recomputed within each block that needs them: by ``grids`` for the later
effects and the errors, and in SQL when they have to be joined to rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrate.defaults import MOVIE
from reelrate.features import get_catalogue_for_features, with_features
from reelrate.functions.numbers import sql_double, to_sql_double_array
from reelrate.models.grids import Grid, Model, Stage
from reelrate.models.metrics import error_table
from reelrate.operators.blocks import ROWS_PER_BLOCK, UserBlocks, block_size, in_place
from reelrate.operators.frames import run_concurrently
from reelrate.operators.lookup import Dimension, FactTable
from reelrate.operators.nearest import attach_nearest, with_nearest
from reelrate.operators.packs import PackedBlocks, SharedSums
from reelrate.operators.sums import Term, as_sql, aggregate_sums
from reelrate.sources.tables import IDS
from reelrate.storage.scratch import ScratchSpace, materialize

# With more models than this in one aggregation, a row of sums is far wider than a rating row.
_SMALL_FAMILY_SIZE = 8
# Arrow and Spark have the same equality semantics for these types.
_SIMPLE_TYPES = {"boolean", "tinyint", "smallint", "int", "bigint", "string", "date"}


@dataclass(frozen=True)
class ModelSpec:
    """Specification of an additive model: its keys in fitting order, and the penalty on all of its effects."""

    keys: tuple[str, ...] = ()
    penalty: float = 0.0

    def __post_init__(self) -> None:
        if not 0 <= self.penalty < math.inf:
            raise ValueError(
                f"the penalty must be a finite number of at least 0, not {self.penalty}"
            )
        if len(set(self.keys)) < len(self.keys):
            raise ValueError(f"a key may be fitted only once: {self.keys}")

    def prefixes(self) -> list[ModelSpec]:
        """Return a spec for each non-empty prefix of the keys, from the first key up to the full model."""
        return [
            ModelSpec(self.keys[:depth], self.penalty)
            for depth in range(1, len(self.keys) + 1)
        ]


def _stage(spec: ModelSpec) -> str:
    """Return the name of the stage whose table holds the model's last effect."""
    return f"_{len(spec.keys)}_{spec.keys[-1]}"


def _has_simple_types(df: DataFrame, columns: Iterable[str]) -> bool:
    return all(dtype in _SIMPLE_TYPES for _, dtype in df.select(*columns).dtypes)


class ModelFamily:
    """Additive models fitted on the labelled rows of ``train``.

    :meth:`attach` joins the fitted tables to a DataFrame; :meth:`effect`, :meth:`support` and
    :meth:`prediction` return SQL expressions over the result. For the keys in ``nearest``, a level unseen
    in training falls back to the closest seen level. If the ``movies`` catalogue is given, the keys after a
    model's first may also be features not yet in ``train``. If ``train`` holds the rows of ``blocks``, and
    these have all keys and labels, the existing partitioning is reused.
    """

    def __init__(
        self,
        train: DataFrame,
        specs: Iterable[ModelSpec],
        label: str = "rating",
        nearest: Sequence[str] = (),
        movies: DataFrame | None = None,
        blocks: UserBlocks | None = None,
    ) -> None:
        self.specs = list(specs)
        self.label = label
        self.nearest = nearest
        self._train = FactTable(train.filter(F.col(label).isNotNull()))
        self._members: dict[str, list[ModelSpec]] = {}
        for term in dict.fromkeys(
            prefix for spec in self.specs for prefix in spec.prefixes()
        ):
            self._members.setdefault(_stage(term), []).append(term)
        self._places = {
            term: idx
            for members in self._members.values()
            for idx, term in enumerate(members)
        }

        self._tables: dict[str, Dimension] = {}
        self._carried: set[str] = set()
        self._blocks = blocks
        self._unstored: dict[str, DataFrame] = {}
        self.n_ratings, self.mean = self._fit_first_effects()
        if blocks is not None or self._needs_blocks():
            with in_place(train.sparkSession):
                self._blocks = blocks or self._lay_out_blocks(movies)
                self._fit_later_stages()
        else:
            if movies is not None:
                self._add_features(movies)
            self._fit_later_stages()

    def effect(self, spec: ModelSpec) -> str:
        """Return SQL for the model's last effect, which is null for levels unseen in training."""
        return as_sql(self._effect(spec))

    def support(self, spec: ModelSpec) -> str:
        """Return SQL for the number of training rows used to fit :meth:`effect`."""
        return f"`{_stage(spec)}_n`"

    def prediction(self, spec: ModelSpec) -> str:
        """Return SQL for the mean plus all effects, not clipped to the rating scale; null if any effect is null."""
        return as_sql(self._prediction(spec))

    def levels(self, spec: ModelSpec) -> DataFrame:
        """Return one row per trained level of the model's last key, for use with :meth:`effect` and :meth:`support`."""
        return self._tables[_stage(spec)].rows

    def effects(self, spec: ModelSpec) -> DataFrame:
        """Return ``(key, n_ratings, effect)`` for every trained level of the model's last key."""
        columns = (
            f"`{spec.keys[-1]}`",
            f"{self.support(spec)} AS n_ratings",
            f"{self.effect(spec)} AS effect",
        )
        return self.levels(spec).selectExpr(*columns)

    def attach(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join all fitted tables to ``df``. With ``how="inner"``, keep only rows that every model can score."""
        if self._blocks is None:
            return attach_nearest(df, list(self._tables.values()), self.nearest, how)
        stored_tables = [
            table
            for stage, table in self._tables.items()
            if stage not in self._unstored
        ]
        blocks = self._blocks.alongside(df)
        joined = self._with_unstored(
            attach_nearest(blocks.rows, stored_tables, self.nearest, how, blocks),
            self._unstored,
        )
        for stage in self._unstored if how == "inner" else ():
            joined = joined.filter(f"`{stage}_n` IS NOT NULL")
        return joined.drop("_block")

    def errors(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Evaluate all models in one pass.

        Returns ``(*by, position, n_rows, n_scored, rmse, penalty)``, where ``position`` is the index into ``specs``.
        """
        if self._is_packable() and _has_simple_types(
            df, [*by, *map(self._key, self._members)]
        ):
            metrics = self._grid_errors(df, by)
        else:
            scorable_conditions = [
                " AND ".join(
                    [
                        "true",
                        *(
                            f"{self.support(term)} IS NOT NULL"
                            for term in spec.prefixes()
                        ),
                    ]
                )
                for spec in self.specs
            ]
            metrics = error_table(
                self.attach(df),
                list(map(self._prediction, self.specs)),
                scorable_conditions,
                self.label,
                by,
            )
        if self._blocks is not None:
            curves = metrics.groupBy(*by).agg(
                F.collect_list(F.struct(*metrics.drop(*by).columns)).alias("_curve")
            )
            with in_place(df.sparkSession):
                metrics = materialize(curves).select(*by, F.inline("_curve"))
        return metrics.withColumn(
            "penalty",
            F.expr(
                f"{to_sql_double_array(spec.penalty for spec in self.specs)}[position]"
            ),
        )

    def _effect(self, spec: ModelSpec) -> Term:
        stage = _stage(spec)
        if len(spec.keys) == 1:
            return f"`{stage}_total` / (`{stage}_n` + ", float(spec.penalty), ")"
        if len(self._members[stage]) == 1:
            return (f"`{stage}_effects`",)
        return f"`{stage}_effects`[", self._places[spec], "]"

    def _prediction(self, spec: ModelSpec) -> Term:
        return sql_double(self.mean), *(
            part for term in spec.prefixes() for part in (" + ", *self._effect(term))
        )

    def _stages_at(self, depth: int) -> list[str]:
        return [
            stage
            for stage, members in self._members.items()
            if len(members[0].keys) == depth
        ]

    def _key(self, stage: str) -> str:
        return self._members[stage][0].keys[-1]

    def _inputs(self, stage: str) -> list[str]:
        """Return the upstream stages of ``stage`` that are not yet joined to the training rows."""
        upstream = {
            _stage(term)
            for member in self._members[stage]
            for term in member.prefixes()[:-1]
        }
        return sorted(upstream - self._carried)

    def _has_user_grid(self) -> bool:
        """Return whether the only id-keyed stage after the first effect is a grid of user effects."""
        id_stages = [
            stage
            for stage, members in self._members.items()
            if members[0].keys[1:] and self._key(stage) in IDS
        ]
        is_grid = [*map(self._key, id_stages)] == ["user_id"] and len(
            self._members[id_stages[0]]
        ) > _SMALL_FAMILY_SIZE
        return is_grid and "user_id" not in self.nearest

    def _is_packable(self) -> bool:
        keys = map(self._key, self._members)
        return (
            bool(self._unstored)
            and self._has_user_grid()
            and _has_simple_types(self._blocks.rows, keys)
        )

    def _needs_blocks(self) -> bool:
        if not any(
            len(spec.keys) > 2 and set(IDS) <= set(spec.keys) for spec in self.specs
        ):
            return False
        return self.n_ratings > ROWS_PER_BLOCK or any(
            table.broadcast_side is None for table in self._tables.values()
        )

    def _lay_out_blocks(self, movies: DataFrame | None) -> UserBlocks:
        """Partition the training rows into user blocks, then join any catalogue features within each block."""
        df = self._train.rows
        keys = list(dict.fromkeys(key for spec in self.specs for key in spec.keys))
        width = max(
            len(members)
            for stage, members in self._members.items()
            if self._key(stage) in IDS
        )
        scratch = ScratchSpace(df.sparkSession)
        size = ROWS_PER_BLOCK if self._has_user_grid() else block_size(width)
        if movies is None or set(keys) <= set(df.columns):
            return UserBlocks.of(df.select(*keys, self.label), scratch, size)
        blocks = UserBlocks.of(df, scratch, size)
        enriched_df = with_features(
            blocks.attach(get_catalogue_for_features(df, movies, keys)), None, keys
        )
        blocks.replace(enriched_df.select("_block", *keys, self.label))
        return blocks

    def _with_unstored(self, df: DataFrame, stages: Iterable[str]) -> DataFrame:
        for stage in stages:
            df = self._blocks.with_per_user(
                df, self._unstored[stage], partial(self._sum_effects, stage)
            )
        return df

    def _add_features(self, movies: DataFrame) -> None:
        """Add catalogue features to the training rows.

        A catalogue too large to broadcast is joined to the movie totals first, so that the ratings are
        shuffled only once for both.
        """
        keys = list(dict.fromkeys(key for spec in self.specs for key in spec.keys))
        catalogue = get_catalogue_for_features(self._train.rows, movies, keys)
        stage = _stage(ModelSpec(MOVIE))
        is_large = catalogue.broadcast_side is None
        prejoined_columns = []
        if is_large and stage in self._tables:
            totals = self._tables[stage].rows
            catalogue = Dimension(
                totals.join(catalogue.rows, "movie_id", "left"),
                "movie_id",
                never_null=IDS,
            )
            prejoined_columns = totals.drop("movie_id").columns
            self._carried.add(stage)
        df = with_features(self._train.attach(catalogue), None, keys).select(
            *keys, self.label, *prejoined_columns
        )
        self._train = FactTable(materialize(df) if is_large else df)

    def _carry_large_tables(self, depth: int) -> None:
        """Pre-join and materialize narrow tables that would otherwise need a shuffle join in several stages."""
        use_counts = Counter(
            name
            for stage in self._members
            if stage not in self._tables
            for name in self._inputs(stage)
        )
        large_stages = [
            stage
            for stage in self._stages_at(depth - 1)
            if use_counts[stage] > 1
            and (depth == 2 or len(self._members[stage]) <= _SMALL_FAMILY_SIZE)
            and self._tables[stage].broadcast_side is None
        ]
        if large_stages:
            self._train = FactTable(
                materialize(
                    self._train.attach(
                        *map(self._tables.get, large_stages), how="inner"
                    )
                )
            )
            self._carried.update(large_stages)

    def _fit_first_effects(self) -> tuple[int, float | None]:
        """Fit the first effect of each model, and return the training row count and mean.

        A count and a total determine a first effect for any penalty, which keeps the rows narrow in
        later shuffles. They also give the mean without another scan of the ratings.
        """
        train = self._train.rows
        agg_exprs = [
            F.count("*").alias("_n"),
            F.sum(F.col(self.label).cast("double")).alias("_total"),
        ]
        stages = self._stages_at(1)
        fit_tasks = [
            partial(materialize, train.groupBy(self._key(stage)).agg(*agg_exprs))
            for stage in stages
        ]
        totals = run_concurrently(train.sparkSession, fit_tasks)
        overall = totals[0] if totals else train.agg(*agg_exprs)
        n_ratings, mean = overall.selectExpr(
            "coalesce(sum(_n), 0)", "try_divide(sum(_total), sum(_n))"
        ).first()
        for stage, table in zip(stages, totals, strict=True):
            key = self._key(stage)
            centred_total = f"_total - _n * {sql_double(mean)} AS `{stage}_total`"
            levels = table.selectExpr(f"`{key}`", f"_n AS `{stage}_n`", centred_total)
            self._tables[stage] = Dimension(levels, key, never_null=IDS)
        return n_ratings, mean

    def _fit_later_stages(self) -> None:
        fit_stage = (
            self._fit_later_effects if self._blocks is None else self._fit_in_blocks
        )
        for depth in range(2, max(len(spec.keys) for spec in self.specs) + 1):
            if self._blocks is None:
                self._carry_large_tables(depth)
            stages = self._stages_at(depth)
            if self._is_packable():
                self._tables.update(self._fit_after_grid(stages))
                continue
            fit_tasks = [partial(fit_stage, stage) for stage in stages]
            self._tables.update(
                zip(
                    stages,
                    run_concurrently(self._train.rows.sparkSession, fit_tasks),
                    strict=True,
                )
            )

    def _fit_later_effects(self, stage: str) -> Dimension:
        key = self._key(stage)
        members = self._members[stage]
        df = self._train.attach(
            *map(self._tables.get, self._inputs(stage)), how="inner"
        )
        # Shuffle before aggregating: rows with only first effects are much narrower than a whole grid's partial sums.
        if len(members) > _SMALL_FAMILY_SIZE and len(members[0].keys) == 2:
            df = self._train.gather(df, key)
        return Dimension.stored(
            self._sum_effects(stage, df, [key]), key, never_null=IDS
        )

    def _fit_in_blocks(self, stage: str) -> Dimension:
        key = self._key(stage)
        inputs = self._inputs(stage)
        sum_effects = partial(self._sum_effects, stage)
        df = self._blocks.attach(
            *(self._tables[name] for name in inputs if name not in self._unstored),
            how="inner",
        )
        df = self._with_unstored(
            df, [name for name in inputs if name in self._unstored]
        )
        if self._unstored.keys() & inputs:
            df = df.filter("user_id IS NOT NULL")
        if key != "user_id":
            return Dimension.stored(sum_effects(df, [key]), key, never_null=IDS)
        user_effects = self._blocks.per_user(df, sum_effects)
        if len(self._members[stage]) <= _SMALL_FAMILY_SIZE or key in self.nearest:
            return Dimension.stored(user_effects, key, never_null=IDS)
        self._unstored[stage] = df
        return Dimension(user_effects, key, never_null=IDS)

    def _model(self, spec: ModelSpec) -> Model:
        return tuple((_stage(term), self._places[term]) for term in spec.prefixes())

    @cached_property
    def _packed(self) -> tuple[PackedBlocks, Grid, SharedSums]:
        stages = {
            stage: Stage(
                self._key(stage),
                [self._model(member)[:-1] for member in members],
                [float(member.penalty) for member in members],
                self._inputs(stage),
            )
            for stage, members in self._members.items()
        }
        packed = PackedBlocks(self._blocks)
        grid = Grid(self.mean or 0.0, self.label, stages, list(self._unstored))
        tables = {stage: self._tables[stage] for stage in grid.stored_inputs([])}
        return packed, grid, packed.shared_sums(grid.user_sums, **tables)

    def _fit_after_grid(self, stages: list[str]) -> dict[str, Dimension]:
        """Fit all stages of one depth in a single pass over the packed blocks."""
        (packed, grid, shared), keys = self._packed, list(map(self._key, stages))
        key_schema = self._blocks.rows.select(*keys).schema.toNullable().toDDL()
        partial_sums = packed.map(
            partial(grid.level_sums, shared, stages),
            f"{key_schema}, _stage STRING, _n BIGINT, _totals ARRAY<DOUBLE>",
            **{stage: self._tables[stage] for stage in grid.stored_inputs(stages)},
        )
        totals = [
            ("get(_totals, ", idx, ")")
            for idx in range(max(len(self._members[stage]) for stage in stages))
        ]
        sums = materialize(
            aggregate_sums(
                partial_sums,
                ["_stage", *keys],
                "_totals",
                totals,
                also={"_n": "sum(_n)"},
            )
        )

        def build_stage_table(stage: str, key: str) -> Dimension:
            penalties = grid.stages[stage].penalties
            effects_sql = f"transform({to_sql_double_array(penalties)}, (penalty, place) -> _totals[place] / (_n + penalty))"
            effects_sql += "[0]" if len(penalties) == 1 else ""
            columns = (
                f"`{key}`",
                f"_n AS `{stage}_n`",
                f"{effects_sql} AS `{stage}_effects`",
            )
            return Dimension(
                sums.filter(F.col("_stage") == stage).selectExpr(*columns),
                key,
                never_null=IDS,
            )

        return dict(zip(stages, map(build_stage_table, stages, keys), strict=True))

    def _grid_errors(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Compute the ``error_table`` of all models by co-partitioning ``df`` with the training user blocks."""
        (packed, grid, shared), df = self._packed, df.filter(
            F.col(self.label).isNotNull()
        )
        join_keys = {
            stage: self._key(stage)
            for stage in self._tables
            if stage not in self._unstored
        }
        for stage, key in join_keys.items():
            if key in self.nearest:
                join_keys[stage] = f"_nearest{stage}"
                df = with_nearest(df, self._tables[stage].rows, key, join_keys[stage])
        user_col = (
            F.col("user_id")
            .try_cast(self._blocks.rows.schema["user_id"].dataType)
            .alias("_user")
        )
        test_blocks = self._blocks.alongside(
            df.select(*dict.fromkeys(["user_id", *join_keys.values(), *by, self.label]))
        )

        def route_stage_table(stage: str) -> DataFrame:
            table = self._tables[stage]
            key = self._key(stage)
            join_key = join_keys[stage]
            lookup = Dimension(
                table.rows.withColumnRenamed(key, join_key), join_key, never_null=IDS
            )
            routed_df = test_blocks.routed(lookup).withColumnRenamed(join_key, key)
            return (
                routed_df.unionByName(self._blocks.routed(table))
                if stage in grid.stored_inputs([])
                else routed_df
            )

        tables = run_concurrently(
            df.sparkSession, [partial(route_stage_table, stage) for stage in join_keys]
        )
        group_schema = (
            df.select(*by, F.lit(0).cast("long").alias("n_rows"))
            .schema.toNullable()
            .toDDL()
        )
        partial_sums = packed.map(
            partial(
                grid.errors,
                shared,
                list(map(self._model, self.specs)),
                join_keys,
                list(by),
            ),
            f"{group_schema}, n_scored ARRAY<BIGINT>, squared ARRAY<DOUBLE>",
            test=test_blocks.rows.select("*", user_col),
            **dict(zip(join_keys, tables, strict=True)),
        )
        sums = partial_sums.select(
            *by,
            "n_rows",
            F.posexplode(F.arrays_zip("n_scored", "squared")).alias("position", "_own"),
        )
        sums = sums.select(*by, "position", "n_rows", "_own.*")
        if not by:
            zero_row_exprs = (
                f"explode(sequence(0, {len(self.specs) - 1}))",
                "0L",
                "0L",
                "0D",
            )
            sums = sums.union(
                df.sparkSession.range(1, numPartitions=1).selectExpr(*zero_row_exprs)
            )
        count_exprs = "sum(n_rows) AS n_rows", "sum(n_scored) AS n_scored"
        rmse = F.expr("sqrt(try_divide(sum(squared), sum(n_scored))) AS rmse")
        return sums.groupBy(*by, "position").agg(*map(F.expr, count_exprs), rmse)

    def _sum_effects(self, stage: str, df: DataFrame, by: list[str]) -> DataFrame:
        prefix_models = [
            ModelSpec(member.keys[:-1], member.penalty)
            for member in self._members[stage]
        ]
        residuals = [
            (f"`{self.label}` - (", *self._prediction(model), ")")
            for model in prefix_models
        ]
        denominators = [
            ("count(*) + ", float(model.penalty)) for model in prefix_models
        ]
        effects_col = f"{stage}_effects"
        table = aggregate_sums(
            df,
            by,
            effects_col,
            residuals,
            denominators,
            also={f"{stage}_n": "count(*)"},
        )
        return (
            table.withColumn(effects_col, F.col(effects_col)[0])
            if len(prefix_models) == 1
            else table
        )
