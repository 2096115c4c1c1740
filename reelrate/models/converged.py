"""Jointly fit movie and user effects by regularized least squares.

Given the movie effects, the optimal user effects have a closed form. Substituting them leaves a
linear system in the movie effects alone, which is solved by conjugate gradients with a diagonal
preconditioner. Alternating least squares would converge slowly wherever a user has rated the same
movie many times; this solver needs only a few iterations, each making two passes over the user-movie pairs.

The system matrix has non-positive off-diagonal entries and positive row sums. The error of every
effect is therefore bounded by the largest ratio of a movie's absolute residual to its row sum.
The stopping criterion uses this bound rather than the step size.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrate.defaults import PENALTY
from reelrate.functions.numbers import sql_double
from reelrate.models.bias import BiasModel
from reelrate.models.pairs import RatedPairs
from reelrate.operators.blocks import in_place
from reelrate.storage.scratch import ScratchSpace


def fit_converged(
    ratings: DataFrame,
    penalty: float = PENALTY,
    tolerance: float = 1e-3,
    patience: int = 100,
) -> BiasModel:
    """Fit until every effect is within ``tolerance`` of the optimum, holding the mean fixed.

    The model's ``details`` record the number of ``iterations`` and the final ``error_bound``. An unconverged model
    is never returned: ``RuntimeError`` is raised if the bound does not improve for ``patience`` consecutive iterations.
    """
    if penalty <= 0:
        raise ValueError("the joint optimum is unique only under a positive penalty")
    with ScratchSpace(ratings.sparkSession) as scratch, in_place(ratings.sparkSession):
        system = _MovieSystem(ratings, penalty, scratch)
        state = checkpoint = system.start()
        sq_norm, error_bound = _residual_size(state)
        best_bound, best_iteration = math.inf, 0
        for iterations in count():
            if error_bound <= tolerance:
                break
            if error_bound < best_bound:
                best_bound, best_iteration = error_bound, iterations
            elif iterations - best_iteration >= patience:
                raise RuntimeError(
                    f"the fit has stalled with effects that may be off by {best_bound:.2g}"
                )
            prev_checkpoint, checkpoint = checkpoint, system.with_response(state)
            scratch.release(prev_checkpoint)
            step_size = (
                sq_norm / checkpoint.selectExpr("sum(direction * response)").first()[0]
            )
            state = checkpoint.withColumns(
                {
                    "effect": F.col("effect") + step_size * F.col("direction"),
                    "residual": F.col("residual") - step_size * F.col("response"),
                }
            )
            prev_sq_norm, (sq_norm, error_bound) = sq_norm, _residual_size(state)
            direction = F.expr("residual / diagonal") + sq_norm / prev_sq_norm * F.col(
                "direction"
            )
            state = state.withColumn("direction", direction)

        scratch.keep(checkpoint)
        movie_effects_df = state.select("movie_id", "n_ratings", "effect")
        effects = {
            "movie_id": movie_effects_df,
            "user_id": scratch.keep(system.user_effects(movie_effects_df)),
        }
    details = {"iterations": iterations, "error_bound": error_bound, "converged": True}
    return BiasModel(
        ratings.sparkSession, system.n_ratings, system.mean, effects, penalty, details
    )


def _residual_size(state: DataFrame) -> tuple[float, float]:
    """Return the squared preconditioned residual norm and an upper bound on the error of any effect."""
    sq_norm, bound = state.selectExpr(
        "sum(residual * residual / diagonal)", "max(abs(residual) / row_sum)"
    ).first()
    return sq_norm or 0.0, bound or 0.0


class _MovieSystem:
    """The linear system in the movie effects, represented by rating counts and sums per user-movie pair."""

    def __init__(
        self, ratings: DataFrame, penalty: float, scratch: ScratchSpace
    ) -> None:
        self._scratch = scratch
        self._pairs = RatedPairs(ratings, scratch)
        self.n_ratings, self.mean = self._pairs.n_ratings, self._pairs.mean
        self._total = f"stars - n * {sql_double(self.mean)}"
        self._penalty = sql_double(penalty)

    def start(self) -> DataFrame:
        """Return the initial state per movie: a zero effect, its residual, and the matrix diagonal and row sum."""
        user_stats_df = self._pairs.per_user(
            self._pairs.blocks.rows,
            f"sum(n) + {self._penalty} AS user_weight",
            f"sum({self._total}) AS user_total",
        )
        movie_stats_df = (
            self._pairs_with(self._scratch.store(user_stats_df), "user_id")
            .groupBy("movie_id")
            .agg(
                F.sum("n").alias("n_ratings"),
                F.expr("sum(total - n * user_total / user_weight) AS residual"),
                F.expr(f"{self._penalty} + sum(n * (1 - n / user_weight)) AS diagonal"),
                F.expr(f"{self._penalty} * (1 + sum(n / user_weight)) AS row_sum"),
            )
        )
        return self._scratch.store(
            movie_stats_df.selectExpr(
                "*", "0D AS effect", "residual / diagonal AS direction"
            )
        )

    def with_response(self, state: DataFrame) -> DataFrame:
        """Set ``response`` to the matrix-vector product of the system matrix and the ``direction`` column."""
        pairs_df = self._pairs_with(state.select("movie_id", "direction"), "movie_id")
        user_avg_expr = f"sum(n * direction) / (sum(n) + {self._penalty}) AS pull"
        user_avg_df = self._scratch.store(self._pairs.per_user(pairs_df, user_avg_expr))
        correction_df = (
            self._pairs_with(user_avg_df, "user_id")
            .groupBy("movie_id")
            .agg(F.expr("sum(n * pull) AS absorbed"))
        )
        response = F.expr(f"(n_ratings + {self._penalty}) * direction - absorbed")
        checkpoint = self._scratch.store(
            state.join(correction_df, "movie_id")
            .withColumn("response", response)
            .drop("absorbed")
        )
        self._scratch.release(user_avg_df)
        return checkpoint

    def user_effects(self, movies: DataFrame) -> DataFrame:
        """Compute the optimal user effects for the given movie effects."""
        return self._pairs.per_user(
            self._pairs_with(movies.select("movie_id", "effect"), "movie_id"),
            "sum(n) AS n_ratings",
            f"sum(total - n * effect) / (sum(n) + {self._penalty}) AS effect",
        )

    def _pairs_with(self, lookup_df: DataFrame, key: str) -> DataFrame:
        return self._pairs.with_values(lookup_df, key).withColumn(
            "total", F.expr(self._total)
        )
