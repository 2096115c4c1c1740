"""Matrix factorization of the additive model's residuals.

The factors are fitted by alternating least squares (ALS), expressed as aggregations: the normal equations
of a user or movie are sums over its ratings. The ratings stay in packed blocks partitioned by user, so an
iteration only shuffles a movie's factors to each block that contains it, and one small linear system back.
A task processes its block one movie shard at a time, so it holds the equations of all its users in memory,
but not those of all its movies.

MLlib's ALS is unsuitable here: it collects all ratings of a movie in one task, which is infeasible under heavy
skew (a single movie with a third of the ratings), and it requires ids that fit in 32 bits.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrate.defaults import PENALTY
from reelrate.functions.vectors import dot
from reelrate.models.bias import BiasModel
from reelrate.models.pairs import RatedPairs
from reelrate.operators.blocks import in_place
from reelrate.operators.frames import run_concurrently
from reelrate.operators.lookup import Dimension, FactTable
from reelrate.operators.packs import (
    Block,
    PackedBlocks,
    SharedSums,
    as_arrays,
    as_matrix,
    from_pack,
    lookup_indices,
    serialize_table,
)
from reelrate.sources.tables import IDS
from reelrate.storage import files
from reelrate.storage.scratch import ScratchSpace

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RATINGS_PER_SHARD = 2_000_000
_SOLVE_BATCH_SIZE = 1 << 14
_MOVIE_SUMS_SCHEMA = "_part INT, sums BINARY, pairs BINARY"


@dataclass(frozen=True)
class FactorSettings:
    """ALS hyperparameters: factor rank, L2 penalty, number of iterations and initialization seed."""

    rank: int = 4
    penalty: float = 8.0
    iterations: int = 5
    seed: int = 1

    def __post_init__(self) -> None:
        if min(self.rank, self.penalty, self.iterations) <= 0:
            raise ValueError(f"rank, penalty and iterations must be positive: {self}")


@dataclass(frozen=True)
class FactorModel:
    """Predicts the additive model's output plus the dot product of the user and movie factors.

    Unseen users and movies are treated as average, so every row gets a prediction.
    """

    bias: BiasModel
    users: DataFrame
    movies: DataFrame

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column."""
        with_factors = FactTable(df).attach(
            Dimension(
                self.movies.withColumnRenamed("factors", "_movie"),
                "movie_id",
                never_null=IDS,
            ),
            Dimension(
                self.users.withColumnRenamed("factors", "_user"),
                "user_id",
                never_null=IDS,
            ),
            onto=self.bias.transform(df),
        )
        interaction = F.coalesce(dot("_user", "_movie"), F.lit(0.0))
        return with_factors.select(
            *df.columns, (F.col("prediction") + interaction).alias("prediction")
        )

    def save(self, path: str) -> None:
        """Write the additive model and both factor tables to a new directory."""
        writes = [
            partial(self.bias.save, f"{path}/bias"),
            partial(files.write_table, self.users, f"{path}/user_factors"),
            partial(files.write_table, self.movies, f"{path}/movie_factors"),
        ]
        run_concurrently(self.bias.spark, writes)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        return cls(
            BiasModel.load(spark, f"{path}/bias"),
            files.read_table(spark, f"{path}/user_factors"),
            files.read_table(spark, f"{path}/movie_factors"),
        )


def fit_factors(ratings: DataFrame, settings: FactorSettings) -> FactorModel:
    """Fit the factor model. Duplicate ratings of a user-movie pair are averaged into one observation."""
    spark = ratings.sparkSession
    with ScratchSpace(spark) as scratch, in_place(spark):
        pairs = RatedPairs(ratings, scratch, values_per_id=settings.rank)
        blocks = pairs.blocks
        bias = pairs.additive_model(PENALTY)
        bias.set(bias.unseenAsAverage, True)
        n_shards = max(
            spark.sparkContext.defaultParallelism, pairs.n_ratings // _RATINGS_PER_SHARD
        )
        shard = F.pmod(F.xxhash64("movie_id"), F.lit(n_shards)).cast("int")
        schemas = {
            key: f"{key} {dtype}, factors ARRAY<DOUBLE>"
            for key, dtype in blocks.rows.select(*IDS).dtypes
        }

        def to_movie_dim(df: DataFrame) -> Dimension:
            return Dimension(df.withColumn("_part", shard), "movie_id", never_null=IDS)

        def to_user_dim(df: DataFrame) -> Dimension:
            return Dimension(df.dropna(subset="user_id"), "user_id", never_null=IDS)

        packed = PackedBlocks(
            blocks,
            blocks.rows.dropna(subset=IDS)
            .selectExpr("_block", *IDS, "stars / n AS rating")
            .withColumn("_part", shard),
            movie_effects=to_movie_dim(bias.effects["movie_id"].drop("n_ratings")),
            user_effects=to_user_dim(bias.effects["user_id"].drop("n_ratings")),
        )
        scratch.release(blocks.rows)
        solver = _AlsSolver(settings.rank, settings.penalty, bias.mean)

        def solve_movie_factors(partial_sums: DataFrame) -> DataFrame:
            return partial_sums.groupBy("_part").applyInArrow(
                lambda table: solver.movies(table), schemas["movie_id"]
            )

        # Initialize the movie factors from a hash of the id, uniformly distributed between -0.5 and 0.5.
        init_sql = ", ".join(
            f"xxhash64({settings.seed}, {axis}, movie_id) / pow(2, 64)"
            for axis in range(settings.rank)
        )
        movies = bias.effects["movie_id"].selectExpr(
            "movie_id", f"array({init_sql}) AS factors"
        )
        for _ in range(settings.iterations - 1):
            shared = packed.shared_sums(solver.user_sums, movies=to_movie_dim(movies))
            partial_sums = packed.map(
                partial(solver.both_halves, shared),
                _MOVIE_SUMS_SCHEMA,
                movies=to_movie_dim(movies),
            )
            previous_movies, movies = movies, scratch.store(
                solve_movie_factors(partial_sums)
            )
            scratch.release(previous_movies)
        shared = packed.shared_sums(solver.user_sums, movies=to_movie_dim(movies))
        users = scratch.keep(
            packed.map(
                partial(solver.users, shared),
                schemas["user_id"],
                movies=to_movie_dim(movies),
            )
        )
        scratch.release(movies)
        partial_sums = packed.map(
            solver.second_half, _MOVIE_SUMS_SCHEMA, users=to_user_dim(users)
        )
        return FactorModel(bias, users, scratch.keep(solve_movie_factors(partial_sums)))


@dataclass(frozen=True)
class _AlsSolver:
    """Executor-side ALS steps, run on a user block or on the partial sums of all blocks for a movie shard."""

    rank: int
    penalty: float
    mean: float | None

    @property
    def n_terms(self) -> int:
        return self.rank * (self.rank + 3) // 2

    def user_sums(self, block: Block) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield the ids and normal equations of the users with ratings in this block."""
        if block.parts:
            ids = pa.concat_arrays(
                [
                    block.table("rows", shard)["user_id"].unique()
                    for shard in block.parts
                ]
            )
            users = block.table("user_effects")
            users = users.filter(pc.is_in(users["user_id"], ids))
            yield users["user_id"], self._sum_users(block, users)

    def users(self, shared: SharedSums, block: Block) -> Iterator[pa.Table]:
        """Solve for the block's user factors, given the factors in its "movies" table."""
        users = block.table("user_effects").combine_chunks()
        factors = self._solve(
            shared.complete(users["user_id"], self._sum_users(block, users))
        )
        output_idx = np.flatnonzero(
            (lookup_indices(users["user_id"], shared.ids) < 0) | block.is_first
        )
        for start in range(0, len(output_idx), _SOLVE_BATCH_SIZE):
            batch_idx = output_idx[start : start + _SOLVE_BATCH_SIZE]
            yield pa.table(
                {
                    "user_id": users["user_id"].take(batch_idx),
                    "factors": as_arrays(factors[batch_idx]),
                }
            )

    def both_halves(self, shared: SharedSums, block: Block) -> Iterator[pa.Table]:
        """Refit the user factors, then compute the block's partial sums of the movie normal equations."""
        users = block.table("user_effects")
        factors = self._solve(
            shared.complete(users["user_id"], self._sum_users(block, users))
        )
        return self._sum_movies(block, users, factors)

    def second_half(self, block: Block) -> Iterator[pa.Table]:
        """Compute the block's partial sums of the movie normal equations, given the factors in its "users" table."""
        users = block.table("user_effects")
        user_factors = block.table("users")
        factors = as_matrix(user_factors["factors"], self.rank)[
            lookup_indices(users["user_id"], user_factors["user_id"])
        ]
        return self._sum_movies(block, users, factors)

    def movies(self, partial_sums: pa.Table) -> pa.Table:
        """Merge the partial sums of one shard and solve for its movie factors."""
        sums, pairs = (
            pa.concat_tables(map(from_pack, partial_sums[name]))
            for name in ("sums", "pairs")
        )
        ids = pa.chunked_array(
            [
                pa.concat_arrays(
                    [table["movie_id"].unique() for table in (sums, pairs)]
                ).unique()
            ]
        )
        sum_idx, pair_idx = (
            lookup_indices(table["movie_id"], ids).astype(np.intp)
            for table in (sums, pairs)
        )
        *factors, residuals = (column.to_numpy() for column in pairs.columns[1:])
        totals = [
            np.bincount(sum_idx, total.to_numpy(), len(ids))
            + np.bincount(pair_idx, term, len(ids))
            for total, term in zip(
                sums.columns[1:], self._terms(factors, residuals), strict=True
            )
        ]
        return pa.table(
            {"movie_id": ids, "factors": as_arrays(self._solve(np.array(totals)))}
        )

    def _shards(self, block: Block, users: pa.Table) -> Iterator[tuple]:
        """Yield each shard's number and movie ids, with each pair's movie index, index into ``users`` and residual."""
        user_lookup = pd.Index(users["user_id"].to_numpy())
        user_effects = users["effect"].to_numpy()
        for shard in block.parts:
            pairs = block.table("rows", shard)
            movies = block.table("movie_effects", shard)
            movie_idx = lookup_indices(pairs["movie_id"], movies["movie_id"]).astype(
                np.intp
            )
            user_idx = user_lookup.get_indexer(pairs["user_id"].to_numpy())
            baseline = (
                self.mean
                + movies["effect"].to_numpy().take(movie_idx)
                + user_effects.take(user_idx)
            )
            yield shard, movies["movie_id"], movie_idx, user_idx, pairs[
                "rating"
            ].to_numpy() - baseline

    def _sum_users(self, block: Block, users: pa.Table) -> np.ndarray:
        sums = np.zeros((self.n_terms, len(users)))
        for shard, ids, movie_idx, user_idx, residuals in self._shards(block, users):
            movies = block.table("movies", shard)
            factors = as_matrix(movies["factors"], self.rank).T.take(
                lookup_indices(ids, movies["movie_id"])[movie_idx], axis=1
            )
            for total, term in zip(sums, self._terms(factors, residuals), strict=True):
                np.add.at(total, user_idx, term)
        return sums

    def _sum_movies(
        self, block: Block, users: pa.Table, user_factors: np.ndarray
    ) -> Iterator[pa.Table]:
        """Pre-aggregate the movie normal equations for each shard.

        Many movies have only one or two pairs in a block. Those pairs are smaller than their sums, so they
        are emitted unaggregated.
        """
        for shard, ids, movie_idx, user_idx, residuals in self._shards(block, users):
            factors = user_factors.take(user_idx, axis=0).T
            is_frequent = (
                np.bincount(movie_idx, minlength=len(ids)) * (self.rank + 1)
                >= self.n_terms
            )
            rare_idx = np.flatnonzero(~is_frequent[movie_idx])
            totals = (
                np.bincount(movie_idx, term, len(ids))[is_frequent]
                for term in self._terms(factors, residuals)
            )
            payload = {
                "sums": [ids.filter(is_frequent), *totals],
                "pairs": [
                    ids.take(movie_idx[rare_idx]),
                    *factors[:, rare_idx],
                    residuals[rare_idx],
                ],
            }
            tables = (
                pa.table(columns, ["movie_id", *map(str, range(len(columns) - 1))])
                for columns in payload.values()
            )
            yield pa.table(
                [[shard], *([serialize_table(table)] for table in tables)],
                ["_part", *payload],
            )

    def _terms(
        self, factors: np.ndarray | list[np.ndarray], residuals: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the per-pair terms of the normal equations for the ridge regression of ``residuals`` on ``factors``."""
        yield from (factor * residuals for factor in factors)
        yield from (
            factors[row] * factors[column]
            for row, column in zip(*np.triu_indices(self.rank), strict=True)
        )

    def _solve(self, sums: np.ndarray) -> np.ndarray:
        """Solve the regularized normal equations, returning one row of factors per column of ``sums``."""
        rank, (rows, columns) = self.rank, np.triu_indices(self.rank)
        factors = np.empty((sums.shape[1], rank))
        for start in range(0, len(factors), _SOLVE_BATCH_SIZE):
            batch = sums[:, start : start + _SOLVE_BATCH_SIZE].T
            gram = np.empty((len(batch), rank, rank))
            gram[:, rows, columns] = gram[:, columns, rows] = batch[:, rank:]
            solution = np.linalg.solve(
                gram + self.penalty * np.eye(rank), batch[:, :rank, None]
            )
            factors[start : start + len(batch)] = solution[:, :, 0]
        return factors
