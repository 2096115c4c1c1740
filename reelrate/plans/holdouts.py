"""Jobs that split the stored ratings into training and evaluation sets."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrate.defaults import (
    MOVIE_USER,
    MOVIE_USER_WEEK,
    MOVIE_USER_WEEK_GENRES,
    TEST_SEED,
    TEST_FRACTION,
    VALIDATION_SEED,
    VALIDATION_FRACTION,
    term_name,
)
from reelrate.features import get_catalogue_for_features, with_features
from reelrate.operators.coverage import assign_splits
from reelrate.operators.frames import union_all
from reelrate.operators.lookup import Dimension, attach
from reelrate.operators.sampling import deal_at_random, stratified_sample
from reelrate.operators.support import bipartite_k_core
from reelrate.sources.tables import (
    MOVIES,
    PACKAGED_RATINGS,
    RATINGS,
    VOTE_COLUMNS,
    get_table_paths,
    filter_rated,
)
from reelrate.storage.job_folder import JobFolder


def holdout_return_cold(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = VALIDATION_SEED,
    share: Fraction | float = VALIDATION_FRACTION,
) -> DataFrame:
    """Split the ratings 90/10, moving sampled rows with an unseen movie, user, week or genres back to training.

    Writes and returns ``split``, partitioned into the training and validation sets.
    """
    input_paths = get_table_paths(data_dir, RATINGS, MOVIES)
    job = JobFolder(
        spark,
        "holdout_return_cold",
        output_dir,
        input_paths,
        seed=seed,
        share=float(share),
    )

    def build_split() -> DataFrame:
        ratings = filter_rated(RATINGS.read(spark, data_dir))
        genres = get_catalogue_for_features(
            ratings, MOVIES.read(spark, data_dir), ["genres"]
        )
        sampled = stratified_sample(ratings, "rating", share, seed, genres)
        splits = assign_splits(
            _with_rating_week(sampled),
            MOVIE_USER_WEEK,
            "validation",
            cold="train",
            source=_with_rating_week(ratings),
        )
        return splits.select(
            *VOTE_COLUMNS, "rating_week", "genres", "drawn", "split_name"
        )

    return job.table("split", build_split, partition_by="split_name")


def holdout_drop_cold(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = TEST_SEED,
    share: Fraction | float = TEST_FRACTION,
) -> DataFrame:
    """Split the denormalized ratings 80/20, dropping sampled rows with an unseen movie, user, week or genres.

    Writes and returns ``split``, partitioned into the training set, the test set and the dropped rows.
    """
    input_paths = get_table_paths(data_dir, PACKAGED_RATINGS)
    job = JobFolder(
        spark,
        "holdout_drop_cold",
        output_dir,
        input_paths,
        seed=seed,
        share=float(share),
    )

    def build_split() -> DataFrame:
        ratings = filter_rated(PACKAGED_RATINGS.read(spark, data_dir)).drop("title")
        sampled = stratified_sample(ratings, "rating", share, seed)
        splits = assign_splits(
            _with_rating_week(sampled),
            MOVIE_USER_WEEK_GENRES,
            "test",
            cold="dropped",
            source=_with_rating_week(ratings),
        )
        return splits.select(*VOTE_COLUMNS, "rating_week", "genres", "split_name")

    return job.table("split", build_split, partition_by="split_name")


def holdout_three_way(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = VALIDATION_SEED,
    test_share: Fraction | float = VALIDATION_FRACTION,
    tuning_share: Fraction | float = VALIDATION_FRACTION,
    drop_cold: bool = False,
) -> DataFrame:
    """Split the ratings 80/10/10, so that the penalty is tuned and evaluated on separate sets.

    The test sample matches the sample taken by :func:`holdout_return_cold`. Cold-start test and tuning rows, whose
    movie, user, week or genres appear in no unsampled row, move back to training, or are dropped with ``drop_cold``.
    Writes and returns ``split``, partitioned by ``split_name``.
    """
    settings = {
        "seed": seed,
        "shares": [float(test_share), float(tuning_share)],
        "drop_cold": drop_cold,
    }
    job = JobFolder(
        spark,
        "holdout_three_way",
        output_dir,
        get_table_paths(data_dir, RATINGS, MOVIES),
        **settings,
    )

    def build_split() -> DataFrame:
        ratings = filter_rated(RATINGS.read(spark, data_dir))
        genres = get_catalogue_for_features(
            ratings, MOVIES.read(spark, data_dir), ["genres"]
        )
        assignments = deal_at_random(
            ratings, "rating", [test_share, tuning_share], seed, genres
        )
        sampled = assignments.selectExpr(
            "*",
            "array('test', 'tuning', 'train')[part] AS drawn_for",
            "part < 2 AS drawn",
        )
        cold_start_split = "dropped" if drop_cold else "train"
        splits = assign_splits(
            _with_rating_week(sampled),
            MOVIE_USER_WEEK,
            F.col("drawn_for"),
            cold_start_split,
            source=_with_rating_week(ratings),
        )
        return splits.select(
            *VOTE_COLUMNS, "rating_week", "genres", "drawn_for", "split_name"
        )

    return job.table("split", build_split, partition_by="split_name")


def _with_rating_week(ratings: DataFrame) -> DataFrame:
    return with_features(ratings, None, ["rating_week"])


def mutual_support_filter(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    minimum: int = 20,
) -> DataFrame:
    """Filter the user-movie graph to its k-core, where every user and movie has at least ``minimum`` neighbours.

    Writes the filtered ``ratings``, and writes and returns ``members``: the remaining ids and their degrees.
    """
    job = JobFolder(
        spark,
        "mutual_support_filter",
        output_dir,
        get_table_paths(data_dir, RATINGS),
        minimum=minimum,
    )
    ratings = filter_rated(RATINGS.read(spark, data_dir))

    def find_members() -> DataFrame:
        return union_all(
            degrees.selectExpr(
                f"'{term_name(key)}' AS kind", f"{key} AS entity_id", "n_partners"
            )
            for key, degrees in bipartite_k_core(
                ratings, "user_id", "movie_id", minimum
            ).items()
        )

    members = job.table("members", find_members)
    dimensions = [
        Dimension(
            members.filter(F.col("kind") == term_name(key)).selectExpr(
                f"entity_id AS {key}"
            ),
            key,
        )
        for key in MOVIE_USER
    ]
    job.table("ratings", lambda: attach(ratings, *dimensions, how="left_semi"))
    return members
