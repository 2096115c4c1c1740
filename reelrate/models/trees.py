"""Tree ensembles fitted to the bias model's residuals, adding time, age, genres and rating counts as features.

User and movie features for training rows are computed out of fold to avoid target leakage. If computed
from all rows, they would include the row's own rating, and the trees would overfit to them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrate.defaults import PENALTY
from reelrate.features import with_features
from reelrate.functions.genres import genre_set
from reelrate.functions.titles import release_year
from reelrate.models.bias import BiasModel, BiasRegressor
from reelrate.models.ensembles import Ensemble, EnsembleSettings, fit_ensemble
from reelrate.models.slots import SlotModels, kfold_training_slots
from reelrate.operators.lookup import Dimension, attach
from reelrate.sources.tables import IDS, VOTE_COLUMNS, filter_rated
from reelrate.storage import files

_FOLDS = 5
# Fill values for nulls: zero for effects and rating counts, and out-of-range sentinels for time features.
_FILL_VALUES = {
    "movie_effect": 0,
    "movie_ratings": 0,
    "user_effect": 0,
    "user_ratings": 0,
    "release_year": -1,
    "rated_at": -1,
    "age": -10_000,
}
_FEATURE_EXPRS = {
    f"_x_{name}": f"double(coalesce({name}, {default})) AS _x_{name}"
    for name, default in _FILL_VALUES.items()
}


def boosted_trees(
    n_trees: int = 6, depth: int = 4, step: float = 0.5, seed: int = 1
) -> EnsembleSettings:
    """Return gradient-boosted tree settings for :func:`fit_trees`."""
    return EnsembleSettings(n_trees, depth, seed, step)


def random_forest(n_trees: int = 10, depth: int = 6, seed: int = 1) -> EnsembleSettings:
    """Return random forest settings for :func:`fit_trees`."""
    return EnsembleSettings(n_trees, depth, seed)


@dataclass(frozen=True)
class TreeModel:
    """A bias model, a genre vocabulary and a tree ensemble for the residuals. Every row gets a prediction."""

    bias: BiasModel
    genres: Sequence[str]
    trees: Ensemble

    def transform(self, df: DataFrame, movies: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to ``df``."""
        features = _with_tree_features(
            self.bias.decompose(attach(df, _build_movie_dimension(movies, self.genres)))
        )
        correction = self.trees.predict(list(_FEATURE_EXPRS), "_genres")
        return features.select(
            *df.columns, (F.col("prediction") + correction).alias("prediction")
        )

    def save(self, path: str) -> None:
        """Save the bias model, trees and genres to a new directory."""
        spark = self.bias.spark
        self.bias.save(f"{path}/bias")
        files.write_json(spark, f"{path}/trees.json", self.trees.as_json())
        files.write_json(spark, f"{path}/genres.json", list(self.genres))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TreeModel:
        """Load a model written by :meth:`save`."""
        genres = files.read_json(spark, f"{path}/genres.json")
        trees = Ensemble.from_json(files.read_json(spark, f"{path}/trees.json"))
        return cls(BiasModel.load(spark, f"{path}/bias"), genres, trees)


def fit_trees(
    ratings: DataFrame, movies: DataFrame, settings: EnsembleSettings
) -> TreeModel:
    """Fit a tree model on all rated rows, using ``settings`` from :func:`boosted_trees` or :func:`random_forest`."""
    with_folds = filter_rated(ratings).withColumn(
        "slot", F.expr(f"int(pmod(xxhash64(user_id, movie_id), {_FOLDS}))")
    )
    fold_models = SlotModels(with_folds, kfold_training_slots(_FOLDS), [PENALTY])
    bias = BiasRegressor(unseenAsAverage=True, blocks=fold_models.blocks).fit(
        fold_models.blocks.rows
    )
    if not bias.n_ratings:
        raise ValueError("there are no ratings to learn from")
    genres = _all_genres(movies)
    out_of_fold = fold_models.decomposed(
        PENALTY, _build_movie_dimension(movies, genres)
    )

    # Inference uses rating counts from all folds, so scale up the out-of-fold counts to match.
    scaled_counts = {
        name: F.col(name) * _FOLDS / (_FOLDS - 1)
        for name in ("movie_ratings", "user_ratings")
    }
    baseline = F.expr("_x_movie_effect + _x_user_effect") + bias.mean
    examples = _with_tree_features(out_of_fold.withColumns(scaled_counts)).withColumns(
        {"label": F.col("rating") - baseline, "draw": F.xxhash64(*VOTE_COLUMNS)}
    )
    return TreeModel(
        bias,
        genres,
        fit_ensemble(examples, list(_FEATURE_EXPRS), "_genres", len(genres), settings),
    )


def _all_genres(movies: DataFrame) -> list[str]:
    return sorted(
        name for (name,) in movies.select(F.explode(genre_set())).distinct().collect()
    )


def _build_movie_dimension(movies: DataFrame, genres: Sequence[str]) -> Dimension:
    """Build a dimension with each movie's release year and its genres encoded as indices into ``genres``."""
    vocab = F.lit(list(genres)).cast("array<string>")
    indices = F.array_remove(
        F.transform(
            genre_set(), lambda name: F.array_position(vocab, name).cast("int") - 1
        ),
        -1,
    )
    movie_features = movies.select(
        "movie_id", release_year().alias("release_year"), indices.alias("_genres")
    )
    return Dimension(movie_features, "movie_id", never_null=IDS)


def _with_tree_features(df: DataFrame) -> DataFrame:
    """Add the tree feature columns. ``df`` must already have the effect and movie dimension columns."""
    features = with_features(
        df.withColumn("_genres", F.coalesce("_genres", F.array())), None, ["age"]
    )
    return features.selectExpr("*", *_FEATURE_EXPRS.values())
