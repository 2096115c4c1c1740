"""Reporting jobs. Each aggregates the loaded ratings once and derives all of its tables from those aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrate.analysis.distributions import (
    build_exploration_charts,
    compute_rating_moments,
)
from reelrate.analysis.genres import get_top_combinations, compute_combination_stats
from reelrate.analysis.profile import (
    RANGE_CHECKS,
    RANGE_MEASURES,
    compute_catalogue_size,
    failing_rows,
    count_check_failures,
    count_ratings,
)
from reelrate.analysis.sketches import (
    SKETCH_SETTINGS,
    estimate_audience,
    build_audience_sketches,
)
from reelrate.features import aggregate_by_movie, with_features
from reelrate.functions.genres import split_genres
from reelrate.operators.frames import small_table, union_all
from reelrate.operators.ordering import top_with_ties, with_count_rank
from reelrate.operators.quantiles import summarize, value_counts
from reelrate.operators.support import group_means
from reelrate.session import unless_set
from reelrate.sources.tables import MOVIES, RATINGS, get_table_paths, filter_rated
from reelrate.storage.job_folder import JobFolder


def ratings_fact_sheet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report overall totals, and rank genres, movies and the top five rating values by count.

    Writes the validated input schemas to ``columns``, plus the sections ``totals``, ``genres``, ``movies``
    and ``rating_values``. Returns the union of the sections. Ties share a rank.
    """
    ratings = RATINGS.read(spark, data_dir)
    movies = MOVIES.read(spark, data_dir)
    job = JobFolder(
        spark,
        "ratings_fact_sheet",
        output_dir,
        get_table_paths(data_dir, RATINGS, MOVIES),
    )
    schema_rows = [
        (name, *column)
        for name, df in (("ratings", ratings), ("movies", movies))
        for column in df.dtypes
    ]
    counts_by_movie, counts_by_value, overall_counts, _ = job.tables(
        movie_counts=lambda: aggregate_by_movie(
            ratings, movies, ["title", "genres"]
        ).selectExpr("movie_id", "title", "genres", "n_rows AS n"),
        value_counts=lambda: count_ratings(ratings).toDF("rating", "n"),
        vote_counts=lambda: ratings.selectExpr(
            "count(*) AS rows",
            "count_if(rating = 0) AS rated_0",
            "count_if(rating = 3) AS rated_3",
            "count(DISTINCT user_id) AS users",
        ),
        columns=lambda: small_table(
            spark,
            schema_rows,
            "table_name STRING, column_name STRING, data_type STRING",
        ),
    )
    totals = overall_counts.withColumn(
        "movies", counts_by_movie.agg(F.count("*")).scalar()
    )
    exploded_genres = counts_by_movie.withColumn(
        "label", F.explode_outer(split_genres())
    )
    sections = job.tables(
        totals=lambda: totals.unpivot([], totals.columns, "label", "n"),
        genres=lambda: with_count_rank(
            exploded_genres.groupBy("label").agg(F.sum("n").alias("n")), "n"
        ),
        movies=lambda: with_count_rank(
            counts_by_movie.selectExpr("title AS label", "movie_id", "n"), "n"
        ),
        rating_values=lambda: top_with_ties(counts_by_value, 5, "n"),
    )
    named_sections = zip(("total", "genre", "movie", "rating"), sections, strict=True)
    report = union_all(
        section.withColumn("section", F.lit(name)) for name, section in named_sections
    )
    return report.select("section", "label", "movie_id", "rating", "n", "place")


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute eight histograms and summary statistics for exploratory analysis of the ratings.

    Writes ``counts``, ``ranges``, ``moments``, ``top_genres`` and ``bins``, and returns ``bins``.
    """
    ratings = filter_rated(RATINGS.read(spark, data_dir))
    movies = MOVIES.read(spark, data_dir)
    job = JobFolder(
        spark,
        "exploration_report",
        output_dir,
        get_table_paths(data_dir, RATINGS, MOVIES),
    )
    movie_stats, user_stats = job.tables(
        movie_totals=lambda: aggregate_by_movie(
            ratings, movies, ["genres", "age"], by=["rating", "rating_year"]
        ),
        user_totals=lambda: group_means(ratings, "user_id"),
    )

    def build_counts() -> DataFrame:
        overall_counts = user_stats.selectExpr(
            "struct(coalesce(sum(n_ratings), 0) AS n_rows, count(*) AS n_users)"
        ).scalar()
        catalogue_size = compute_catalogue_size(
            movie_stats.select("movie_id", "genres").distinct()
        )
        return catalogue_size.withColumn("votes", overall_counts).select(
            "votes.*", *catalogue_size.columns
        )

    bins, *_ = job.tables(
        bins=lambda: build_exploration_charts(movie_stats, user_stats),
        counts=build_counts,
        ranges=lambda: summarize(
            value_counts(movie_stats, RANGE_MEASURES, "n_ratings"), RANGE_MEASURES
        ),
        moments=lambda: compute_rating_moments(movie_stats),
        top_genres=lambda: get_top_combinations(
            compute_combination_stats(movie_stats), 10
        ),
    )
    return bins


def ratings_range_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the ratings that fail each data quality check on rating scale, years and catalogue membership.

    Writes ``failing_rows``, which lists the names of the failed checks for each row.
    """
    ratings = RATINGS.read(spark, data_dir)
    movies = MOVIES.read(spark, data_dir)
    job = JobFolder(
        spark,
        "ratings_range_audit",
        output_dir,
        get_table_paths(data_dir, RATINGS, MOVIES),
    )
    feature_columns = ["rating_year", "release_year", "listed"]
    invalid_rows = job.table(
        "failing_rows",
        lambda: failing_rows(
            with_features(ratings, movies, feature_columns), RANGE_CHECKS
        ),
    )
    return count_check_failures(invalid_rows, RANGE_CHECKS)


def approx_audience_by_genre(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct users and movies per genre and year. Rows with a null year cover all years.

    Writes the ``sketches``, which :func:`~reelrate.analysis.sketches.estimate_audience` can use to
    estimate any other range of years without rereading the ratings.
    """
    job = JobFolder(
        spark,
        "approx_audience_by_genre",
        output_dir,
        get_table_paths(data_dir, RATINGS, MOVIES),
    )
    ratings = RATINGS.read(spark, data_dir)
    movies = MOVIES.read(spark, data_dir)
    with unless_set(spark, SKETCH_SETTINGS):
        sketches = job.table(
            "sketches", lambda: build_audience_sketches(ratings, movies)
        )
    return union_all(
        [
            estimate_audience(sketches, "genre", "rating_year"),
            estimate_audience(sketches, "genre"),
        ]
    )
