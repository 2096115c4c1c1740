"""Ratings pre-aggregated by user and movie for iterative model fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrate.functions.numbers import sql_double
from reelrate.models.bias import BiasModel
from reelrate.operators.blocks import UserBlocks
from reelrate.operators.lookup import Dimension
from reelrate.sources.tables import IDS, filter_rated
from reelrate.storage.scratch import ScratchSpace

# Each pass replicates a movie's values to every block containing it, so blocks are as large as a task can handle.
_PAIRS_PER_BLOCK = 32_000_000
_VALUES_PER_BLOCK = 128_000_000


class RatedPairs:
    """User-partitioned ``blocks`` of ``(user_id, movie_id, n, stars)``, with the global rating count and ``mean``."""

    def __init__(
        self, ratings: DataFrame, scratch: ScratchSpace, values_per_id: int = 1
    ) -> None:
        self._scratch = scratch
        pairs = filter_rated(ratings).selectExpr(*IDS, "1L AS n", "rating AS stars")
        pairs_per_block = min(_PAIRS_PER_BLOCK, _VALUES_PER_BLOCK // values_per_id)
        self.blocks = UserBlocks.of(
            pairs, scratch, pairs_per_block, summed=["n", "stars"]
        )
        global_stats = self.blocks.rows.selectExpr(
            "coalesce(sum(n), 0)", "try_divide(sum(stars), sum(n))"
        )
        self.n_ratings, self.mean = global_stats.first()

    def with_values(self, lookup: DataFrame, key: str) -> DataFrame:
        """Join the pairs on ``key`` to a lookup table that has a row for every user or for every movie."""
        return self.blocks.attach(Dimension(lookup, key, never_null=IDS), how="inner")

    def per_user(self, df: DataFrame, *agg_exprs: str) -> DataFrame:
        """Aggregate ``df`` by user with the SQL expressions ``agg_exprs``. ``df`` must derive from the pairs."""
        return self.blocks.per_user(
            df, lambda part, keys: part.groupBy(*keys).agg(*map(F.expr, agg_exprs))
        )

    def additive_model(self, penalty: float) -> BiasModel:
        """Fit the same movie and user bias model that ``BiasRegressor`` would fit on the underlying ratings."""

        def build_effect_aggs(prior_effect: str) -> list[str]:
            residual = f"stars - n * ({sql_double(self.mean)} + {prior_effect})"
            return [
                "sum(n) AS n_ratings",
                f"sum({residual}) / (sum(n) + {sql_double(penalty)}) AS effect",
            ]

        movies = self._scratch.keep(
            self.blocks.rows.groupBy("movie_id").agg(
                *map(F.expr, build_effect_aggs("0"))
            )
        )
        joined = self.with_values(movies.drop("n_ratings"), "movie_id")
        effects = {
            "movie_id": movies,
            "user_id": self._scratch.keep(
                self.per_user(joined, *build_effect_aggs("effect"))
            ),
        }
        return BiasModel(
            self._scratch.spark, self.n_ratings, self.mean, effects, penalty
        )
