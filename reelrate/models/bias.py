"""The additive bias model as a ``pyspark.ml`` estimator. See :mod:`.family` for the fitting procedure."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrate.defaults import MOVIE, MOVIE_USER, NEAREST_KEYS, PENALTY, term_name
from reelrate.functions.numbers import sql_double
from reelrate.models.family import ModelFamily, ModelSpec
from reelrate.operators.blocks import UserBlocks
from reelrate.operators.frames import run_concurrently, small_table, union_all
from reelrate.operators.lookup import Dimension
from reelrate.operators.nearest import attach_nearest
from reelrate.sources.tables import IDS
from reelrate.storage import files


class _BiasParams(HasLabelCol, HasPredictionCol):
    keyCols = Param(
        Params._dummy(),
        "keyCols",
        "key columns, in the order of fitting",
        TypeConverters.toListString,
    )
    penalty = Param(
        Params._dummy(),
        "penalty",
        "added to the count of every level",
        TypeConverters.toFloat,
    )
    nearestCols = Param(
        Params._dummy(),
        "nearestCols",
        "keys whose unseen levels take the nearest one",
        TypeConverters.toListString,
    )
    unseenAsAverage = Param(
        Params._dummy(),
        "unseenAsAverage",
        "give an unseen level the effect 0 rather than the row a null prediction",
        TypeConverters.toBoolean,
    )

    def getPenalty(self) -> float:
        """Return the regularization penalty, which is added to each level's rating count."""
        return self.getOrDefault(self.penalty)


class BiasRegressor(Estimator, _BiasParams):
    """Estimator that fits the global mean and one regularized effect per key. Rows with a null label are ignored.

    If the ``movies`` catalogue is provided, keys after the first may be features that are not yet in the input.
    When fitting on the rows of a ``UserBlocks``, also pass it as ``blocks`` to avoid shuffling the ratings.
    In that case every row must have a label.
    """

    def __init__(
        self,
        keyCols: Sequence[str] = MOVIE_USER,
        penalty: float = PENALTY,
        *,
        nearestCols: Sequence[str] = NEAREST_KEYS,
        unseenAsAverage: bool = False,
        labelCol: str = "rating",
        predictionCol: str = "prediction",
        movies: DataFrame | None = None,
        blocks: UserBlocks | None = None,
    ) -> None:
        super().__init__()
        self._movies = movies
        self._blocks = blocks
        self._set(
            keyCols=keyCols,
            penalty=penalty,
            nearestCols=nearestCols,
            unseenAsAverage=unseenAsAverage,
            labelCol=labelCol,
            predictionCol=predictionCol,
        )

    def _fit(self, dataset: DataFrame) -> BiasModel:
        spec = ModelSpec(tuple(self.getOrDefault(self.keyCols)), self.getPenalty())
        family = ModelFamily(
            dataset,
            [spec],
            self.getLabelCol(),
            movies=self._movies,
            blocks=self._blocks,
        )
        effects = {term.keys[-1]: family.effects(term) for term in spec.prefixes()}
        return self._copyValues(
            BiasModel(
                dataset.sparkSession,
                family.n_ratings,
                family.mean,
                effects,
                spec.penalty,
            )
        )


class BiasModel(Model, _BiasParams):
    """Fitted bias model, holding the training mean and one ``(key, n_ratings, effect)`` table per key.

    ``details`` holds additional fit metadata and is saved with the model.
    """

    def __init__(
        self,
        spark: SparkSession,
        n_ratings: int,
        mean: float | None,
        effects: Mapping[str, DataFrame],
        penalty: float,
        details: Mapping[str, Any] | None = None,
    ) -> None:
        super().__init__()
        self._set(
            keyCols=list(effects),
            penalty=penalty,
            nearestCols=[],
            unseenAsAverage=False,
            labelCol="rating",
        )
        self.spark = spark
        self.n_ratings = n_ratings
        self.mean = mean
        self.effects = dict(effects)
        self.details = dict(details or {})
        self._lookups = [
            Dimension(
                table.toDF(
                    key, f"{term_name(key)}_ratings", f"{term_name(key)}_effect"
                ),
                key,
                never_null=IDS,
            )
            for key, table in effects.items()
        ]

    def decompose(self, df: DataFrame, blocks: UserBlocks | None = None) -> DataFrame:
        """Add the prediction and each term's effect and training count, e.g. ``movie_effect`` and ``movie_ratings``."""
        effect_exprs = [f"`{term_name(key)}_effect`" for key in self.effects]
        if self.getOrDefault(self.unseenAsAverage):
            effect_exprs = [f"coalesce({expr}, 0)" for expr in effect_exprs]
        joined_df = attach_nearest(
            df, self._lookups, self.getOrDefault(self.nearestCols), blocks=blocks
        )
        return joined_df.withColumn(
            self.getPredictionCol(),
            F.expr(" + ".join([sql_double(self.mean), *effect_exprs])),
        )

    def transform_within(self, blocks: UserBlocks, df: DataFrame) -> DataFrame:
        """Apply ``transform`` to a DataFrame derived from ``blocks``, preserving its block partitioning."""
        return self._transform(df, blocks)

    def _transform(
        self, dataset: DataFrame, blocks: UserBlocks | None = None
    ) -> DataFrame:
        input_df = dataset.drop(self.getPredictionCol())
        return self.decompose(input_df, blocks).select(
            *input_df.columns, self.getPredictionCol()
        )

    def terms(self, level: str = "level_id", level_type: str = "bigint") -> DataFrame:
        """Return all model terms as one ``(term, level, n_ratings, effect)`` table, including a row for the mean."""
        mean_df = small_table(
            self.spark,
            [("mean", None, self.n_ratings, self.mean)],
            f"term STRING, {level} {level_type}, n_ratings BIGINT, effect DOUBLE",
        )
        effect_dfs = (
            table.select(
                F.lit(term_name(key)).alias("term"),
                F.col(key).cast(level_type).alias(level),
                "n_ratings",
                "effect",
            )
            for key, table in self.effects.items()
        )
        return union_all([mean_df, *effect_dfs])

    def save(self, path: str) -> None:
        """Write the effect tables and then ``model.json`` to a new directory."""
        writes = [
            partial(files.write_table, table, f"{path}/effects/{key}")
            for key, table in self.effects.items()
        ]
        run_concurrently(self.spark, writes)
        params = {param.name: value for param, value in self.extractParamMap().items()}
        metadata = {
            "n_ratings": self.n_ratings,
            "mean": self.mean,
            "params": params,
            "details": self.details,
        }
        files.write_json(self.spark, f"{path}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BiasModel:
        """Load a model written by :meth:`save`."""
        metadata = files.read_json(spark, f"{path}/model.json")
        params = metadata["params"]
        effects = {
            key: files.read_table(spark, f"{path}/effects/{key}")
            for key in params["keyCols"]
        }
        model = cls(
            spark,
            metadata["n_ratings"],
            metadata["mean"],
            effects,
            params["penalty"],
            metadata["details"],
        )
        return model._set(**params)


def movie_effects(ratings: DataFrame, penalty: float) -> DataFrame:
    """Fit a movie-only bias model and return its ``(movie_id, n_ratings, effect)`` table."""
    return BiasRegressor(MOVIE, penalty).fit(ratings).effects["movie_id"]
