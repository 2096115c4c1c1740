"""End-to-end model runs: split the ratings, fit additive models on the training set and score them on the holdout.

A tuned model's penalty is selected on the same rows used to report its error, so that error is slightly
optimistic; :func:`reelrate.plans.training.tune_then_test` uses an independent test set. Every run takes the
``seed`` of its split, the holdout fraction ``share``, and a ``grid`` of penalties or a fixed ``penalty``.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import cache, partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrate.analysis.genres import sum_genre_indicators
from reelrate.analysis.profile import (
    RANGE_CHECKS,
    count_check_failures,
    compute_overview,
)
from reelrate.analysis.rankings import get_top_effects, get_most_rated
from reelrate.defaults import (
    HASHED_COLUMNS,
    MOVIE,
    MOVIE_USER,
    MOVIE_USER_AGE,
    MOVIE_USER_WEEK,
    MOVIE_USER_WEEK_GENRES,
    PENALTY,
    PENALTY_GRID,
    TARGET_RMSE,
    TEST_SEED,
    TEST_FRACTION,
    VALIDATION_SEED,
    VALIDATION_FRACTION,
)
from reelrate.features import with_features
from reelrate.models.bias import BiasModel, BiasRegressor
from reelrate.models.family import ModelSpec
from reelrate.models.lineup import (
    UNREGULARIZED_MODELS,
    REGULARIZED_MOVIE,
    fit_lineup,
    leaderboard,
    lineup_scores,
    unregularized_lineup,
    score_lineup,
    tuned,
    tuning_curve,
)
from reelrate.models.metrics import rmse
from reelrate.operators.coverage import assign_splits
from reelrate.operators.frames import union_all
from reelrate.operators.sampling import stratified_sample_by_md5
from reelrate.plans.export import ExportJob, parts
from reelrate.sources.tables import (
    PACKAGED_RATINGS,
    VOTE_COLUMNS,
    get_table_paths,
    filter_rated,
)
from reelrate.storage.job_folder import JobFolder


def model_comparison_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = VALIDATION_SEED,
    share: Fraction = VALIDATION_FRACTION,
    grid: Sequence[float] = PENALTY_GRID,
) -> DataFrame:
    """Build a leaderboard of five unregularized models and the tuned movie and user model from the text export.

    Writes ``split``, ``top_movie_effects``, ``tuning_curve`` and ``leaderboard``. Returns ``leaderboard``.
    """
    job = ExportJob(
        spark,
        "model_comparison_run",
        data_dir,
        output_dir,
        [seed],
        share=share,
        grid=grid,
    )
    train, validation = parts(job.modelling_split(seed, share), "train", "validation")
    model_specs = UNREGULARIZED_MODELS | tuned(MOVIE_USER, grid=grid)
    get_models = cache(lambda: fit_lineup(train, model_specs))
    scores = job.table(
        "scores", lambda: lineup_scores(get_models(), validation, model_specs)
    )
    leaderboard_df, *_ = job.tables(
        leaderboard=lambda: leaderboard(scores).drop("test_rows"),
        tuning_curve=lambda: tuning_curve(scores),
        top_movie_effects=lambda: get_top_effects(
            get_models().effects(ModelSpec(MOVIE)), job.movies, 10
        ),
    )
    return leaderboard_df


def report_results_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = VALIDATION_SEED,
    share: Fraction = VALIDATION_FRACTION,
    grid: Sequence[float] = PENALTY_GRID,
) -> DataFrame:
    """Evaluate five unregularized models and the tuned movie, user and age model against the target RMSE.

    Reads the text export. Writes ``split``, ``range_checks`` for the training set, ``tuning_curve``,
    ``verdict`` (whether every model beats the mean baseline) and ``results``. Returns ``results``.
    """
    job = ExportJob(
        spark,
        "report_results_run",
        data_dir,
        output_dir,
        [seed],
        share=share,
        grid=grid,
    )
    train, validation = parts(job.modelling_split(seed, share), "train", "validation")
    checks = {
        name: RANGE_CHECKS[name]
        for name in ("off_scale", "rating_year_range", "release_year_range")
    }
    scores, _ = job.tables(
        scores=lambda: score_lineup(
            train, validation, UNREGULARIZED_MODELS | tuned(MOVIE_USER_AGE, grid=grid)
        ),
        range_checks=lambda: count_check_failures(train, checks),
    )
    leaderboard_df = (
        leaderboard(scores)
        .drop("test_rows")
        .withColumn("meets_target", F.col("rmse") < TARGET_RMSE)
    )
    results, *_ = job.tables(
        results=lambda: leaderboard_df,
        tuning_curve=lambda: tuning_curve(scores),
        verdict=lambda: leaderboard_df.selectExpr(
            "count(rmse) = count(*) AND max(rmse) FILTER (WHERE model != 'mean')"
            " < min(rmse) FILTER (WHERE model = 'mean') AS every_model_beats_mean",
            "min_by(model, rmse) AS best_model",
            "min(rmse) AS best_rmse",
        ),
    )
    return results


def four_effect_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = VALIDATION_SEED,
    share: Fraction = VALIDATION_FRACTION,
    penalty: float = PENALTY,
) -> DataFrame:
    """Fit the movie, user, week and genres model on the text export and compute its validation RMSE.

    Writes ``split``, ``training_overview``, ``genre_totals``, ``most_rated_movies``, ``model``,
    ``predictions`` and the single-row ``result``. Returns ``result``.
    """
    job = ExportJob(
        spark,
        "four_effect_run",
        data_dir,
        output_dir,
        [seed],
        share=share,
        penalty=penalty,
    )

    def build_split() -> DataFrame:
        split = with_features(
            job.hold_out(MOVIE_USER_WEEK, seed, share), job.movies, ["genres"]
        )
        return split.select("split_name", *VOTE_COLUMNS, "rating_week", "genres")

    train, validation = parts(
        job.table("split", build_split, partition_by="split_name"),
        "train",
        "validation",
    )
    model = job.model(
        BiasModel, lambda: BiasRegressor(MOVIE_USER_WEEK_GENRES, penalty).fit(train)
    )
    # Every training row has a rating, so the model's per-movie rating counts can be reused as row counts.
    counts = model.effects["movie_id"].selectExpr("movie_id", "n_ratings AS n_rows")
    counts_with_genres = counts.join(
        job.movies.select("movie_id", "genres"), "movie_id", "left"
    )

    def build_result() -> DataFrame:
        return job.table("predictions", lambda: model.transform(validation)).agg(
            F.lit(model.n_ratings).cast("long").alias("train_rows"),
            F.count("*").alias("validation_rows"),
            F.lit(model.mean).cast("double").alias("mean_rating"),
            rmse("prediction").alias("rmse"),
        )

    result_df, *_ = job.tables(
        result=build_result,
        training_overview=lambda: compute_overview(train, counts_with_genres),
        genre_totals=lambda: sum_genre_indicators(counts_with_genres),
        most_rated_movies=lambda: get_most_rated(counts, job.movies, 10),
    )
    return result_df


def packaged_comparison_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = TEST_SEED,
    share: Fraction = TEST_FRACTION,
    grid: Sequence[float] = PENALTY_GRID,
) -> DataFrame:
    """Build a leaderboard from the pre-joined ratings table, using an 80/20 split that drops cold-start test rows.

    Writes ``split``, ``counts``, ``tuning_curve`` and ``leaderboard``. Returns ``leaderboard``.
    """
    packaged_ratings = PACKAGED_RATINGS.read(spark, data_dir)
    input_paths = get_table_paths(data_dir, PACKAGED_RATINGS)
    job = JobFolder(
        spark,
        "packaged_comparison_run",
        output_dir,
        input_paths,
        seed=seed,
        share=share,
        grid=grid,
    )

    def build_split() -> DataFrame:
        ratings = (
            filter_rated(packaged_ratings).filter("rated_at IS NOT NULL").drop("title")
        )
        tie_breakers = ["rating", F.asc_nulls_last("genres")]
        sampled = stratified_sample_by_md5(
            ratings, "rating", share, seed, HASHED_COLUMNS, tie_breakers
        )
        sampled = with_features(sampled, None, ["rating_week"])
        return assign_splits(
            sampled, MOVIE_USER_WEEK_GENRES, held_out="test", cold="dropped"
        ).drop("stratum", "drawn")

    split = job.table("split", build_split, partition_by="split_name")
    model_specs = (
        unregularized_lineup((), MOVIE, MOVIE_USER)
        | REGULARIZED_MOVIE
        | tuned(MOVIE_USER_WEEK_GENRES, grid=grid)
    )
    scores, _ = job.tables(
        scores=lambda: score_lineup(*parts(split, "train", "test"), model_specs),
        counts=lambda: split.selectExpr(
            "count(DISTINCT user_id) AS n_users",
            "count(DISTINCT movie_id) AS n_movies",
            "count_if(split_name = 'dropped') AS discarded_rows",
        ),
    )
    leaderboard_df, _ = job.tables(
        leaderboard=lambda: leaderboard(scores),
        tuning_curve=lambda: tuning_curve(scores),
    )
    return leaderboard_df


def split_sensitivity_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seeds: Sequence[int] = (VALIDATION_SEED, TEST_SEED),
    percentages: Sequence[int] = (10, 20),
    grid: Sequence[float] = PENALTY_GRID,
    penalty: float = PENALTY,
) -> DataFrame:
    """Tune the movie and user model across several seeds and holdout sizes to measure sensitivity to the split.

    Writes each split's scores, all ``tuning_curves``, and the ``results`` with the settings used. Returns one
    row per split, with the RMSE of the mean baseline, the fixed ``penalty`` and the best penalty in ``grid``.
    """
    settings = {"percentages": percentages, "grid": grid, "penalty": penalty}
    job = ExportJob(
        spark,
        "split_sensitivity_run",
        data_dir,
        output_dir,
        seeds,
        with_catalogue=False,
        **settings,
    )
    model_specs = (
        unregularized_lineup(())
        | {"fixed": [ModelSpec(MOVIE_USER, penalty)]}
        | tuned(MOVIE_USER, grid=grid)
    )
    split_columns = ["seed", "holdout_percent"]

    def score_split(seed: int, percent: int) -> DataFrame:
        train, validation = parts(
            job.hold_out(MOVIE_USER, seed, Fraction(percent, 100)),
            "train",
            "validation",
        )
        models = fit_lineup(train, model_specs)
        metadata_exprs = (
            f"{seed}L AS seed",
            f"{percent} AS holdout_percent",
            f"{models.n_ratings}L AS train_rows",
        )
        return lineup_scores(models, validation, model_specs).selectExpr(
            *metadata_exprs, "*"
        )

    splits = product(seeds, percentages)
    scores = job.tables(
        **{
            f"scores_{seed}_{percent}": partial(score_split, seed, percent)
            for seed, percent in splits
        }
    )
    curves = job.table(
        "tuning_curves",
        lambda: union_all(tuning_curve(df, *split_columns) for df in scores),
    )

    def build_results() -> DataFrame:
        best = curves.filter("is_best").selectExpr(
            *split_columns, "penalty AS best_penalty", "rmse AS best_rmse"
        )
        return (
            union_all(scores)
            .groupBy(
                *split_columns, "train_rows", F.col("n_rows").alias("validation_rows")
            )
            .agg(
                F.expr("max(rmse) FILTER (WHERE model = 'mean') AS baseline_rmse"),
                F.expr("max(rmse) FILTER (WHERE model = 'fixed') AS fixed_rmse"),
            )
            .join(best, split_columns, "left")
            .withColumns(
                {
                    "fixed_penalty": F.lit(float(penalty)),
                    "grid": F.lit(list(map(float, grid))),
                }
            )
        )

    return job.table("results", build_results).drop("fixed_penalty", "grid")
