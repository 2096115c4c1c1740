"""Jobs that ingest the text export into tables: the joined ratings, or training and validation sets."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrate.analysis.profile import RANGE_MEASURES, profile_tables
from reelrate.defaults import (
    HASHED_COLUMNS,
    MOVIE_USER,
    VALIDATION_SEED,
    VALIDATION_FRACTION,
)
from reelrate.features import build_modelling_table, with_features
from reelrate.operators.coverage import assign_splits, flag_unseen
from reelrate.operators.ordering import with_row_numbers
from reelrate.operators.quantiles import summarize, value_counts
from reelrate.operators.sampling import stratified_sample_by_md5, md5_byte
from reelrate.sources.tables import (
    MOVIES,
    PACKAGED_RATINGS,
    PROBE_RATINGS,
    RATINGS,
    VOTE_COLUMNS,
)
from reelrate.sources.text_export import (
    MOVIE_FILES,
    RATING_FILES,
    build_movie_catalogue,
    parse_movie_lines,
    parse_rating_lines,
)
from reelrate.storage.job_folder import JobFolder


class ExportJob(JobFolder):
    """A job that starts by loading a text export. The text is parsed once, and no line is silently dropped.

    ``ratings`` holds the valid ratings and ``movies`` the catalogue, unless ``with_catalogue`` is false.
    The ``quarantine`` table holds every rejected line with its file name and rejection reason. The parsed
    ratings are stored with a precomputed sampling hash byte for each of the ``seeds`` used to split them.
    """

    def __init__(
        self,
        spark: SparkSession,
        job: str,
        export_dir: str,
        output_dir: str | None,
        seeds: Sequence[int] = (),
        with_catalogue: bool = True,
        **settings: Any,
    ) -> None:
        sources = (RATING_FILES, MOVIE_FILES) if with_catalogue else (RATING_FILES,)
        input_paths = [source.path(spark, export_dir) for source in sources]
        super().__init__(spark, job, output_dir, input_paths, seeds=seeds, **settings)
        self._tickets = {seed: f"ticket_{index}" for index, seed in enumerate(seeds)}

        def parse_ratings() -> DataFrame:
            lines = parse_rating_lines(RATING_FILES.read(spark, export_dir))
            hash_cols = {
                name: md5_byte(seed, HASHED_COLUMNS)
                for seed, name in self._tickets.items()
            }
            return lines.withColumns(
                {"raw_line": F.expr("if(status = 'ok', NULL, raw_line)"), **hash_cols}
            )

        if with_catalogue:
            rating_lines, movie_lines = self.tables(
                parsed_ratings=parse_ratings,
                parsed_movies=lambda: parse_movie_lines(
                    MOVIE_FILES.read(spark, export_dir)
                ),
            )
            self.movies, _ = self.tables(
                catalogue=lambda: build_movie_catalogue(movie_lines),
                quarantine=lambda: _rejected_ratings(rating_lines).unionByName(
                    _rejected_movies(movie_lines)
                ),
            )
        else:
            rating_lines = self.table("parsed_ratings", parse_ratings)
            self.table("quarantine", lambda: _rejected_ratings(rating_lines))
        self._accepted = rating_lines.filter("status = 'ok'")
        self.ratings = self._accepted.select(*VOTE_COLUMNS)

    def hold_out(self, keys: Sequence[str], seed: int, share: Fraction) -> DataFrame:
        """Return the ratings with ``split_name``, sampling ``share`` for validation. Cold-start rows stay in train."""
        ratings = self._accepted.select(*VOTE_COLUMNS, hash_col := self._tickets[seed])
        sampled = stratified_sample_by_md5(
            ratings,
            "rating",
            share,
            seed,
            HASHED_COLUMNS,
            ["rating"],
            stored_byte=hash_col,
        )
        return assign_splits(
            with_features(sampled, None, keys),
            keys,
            held_out="validation",
            cold="train",
        )

    def modelling_split(self, seed: int, share: Fraction) -> DataFrame:
        """Return the stored ``split`` table with its features, partitioned into training and validation."""
        return self.table(
            "split",
            lambda: build_modelling_table(
                self.hold_out(MOVIE_USER, seed, share), self.movies, keep=["split_name"]
            ),
            partition_by="split_name",
        )


def parts(df: DataFrame, *split_names: str) -> list[DataFrame]:
    """Return one DataFrame per requested split, without the ``split_name`` column."""
    return [
        df.filter(F.col("split_name") == name).drop("split_name")
        for name in split_names
    ]


def load_ratings_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the text export and join each valid rating to its movie's title and genres.

    Writes ``joined_ratings``, ``catalogue`` and ``quarantine``. Returns the stored ``joined_ratings``.
    """
    job = ExportJob(spark, "load_ratings_export", data_dir, output_dir)
    return job.table(
        "joined_ratings",
        lambda: with_features(job.ratings, job.movies, ["title", "genres"]),
    )


def prepare_train_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = VALIDATION_SEED,
    share: Fraction = VALIDATION_FRACTION,
) -> DataFrame:
    """Split the text export 90/10 for modelling, so that every validation user and movie appears in training.

    Writes ``split``, the ``ranges`` of its numeric columns and the ``coverage`` check. Returns ``split``.
    """
    job = ExportJob(
        spark, "prepare_train_validation", data_dir, output_dir, [seed], share=share
    )
    split = job.modelling_split(seed, share)
    train, validation = parts(split, "train", "validation")
    coverage, _ = job.tables(
        coverage=lambda: flag_unseen(validation, train, MOVIE_USER).selectExpr(
            "count(*) AS validation_rows",
            "count_if(unseen_movie_id OR unseen_user_id) AS cold_rows",
        ),
        ranges=lambda: summarize(value_counts(split, RANGE_MEASURES), RANGE_MEASURES),
    )
    if n_cold_start := coverage.first()["cold_rows"]:
        raise RuntimeError(
            f"{n_cold_start} validation rows in {job.path} have a user or movie that training lacks"
        )
    return split


def export_to_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = VALIDATION_SEED,
    share: Fraction = VALIDATION_FRACTION,
) -> DataFrame:
    """Convert the text export into a data directory for the other queries, and return a profile of its tables.

    The training rows become ``ratings``, the validation rows ``probe_ratings``, and the catalogue
    ``movies``; ``packaged_ratings`` has all rows with their titles and genres.
    """
    job = ExportJob(
        spark, "export_to_tables", data_dir, output_dir, [seed], share=share
    )
    split = job.table(
        "split",
        lambda: job.hold_out(MOVIE_USER, seed, share).drop("stratum", "drawn"),
        "split_name",
    )
    train, validation = parts(split, "train", "validation")
    builders = {
        RATINGS.name: lambda: train,
        MOVIES.name: lambda: job.movies,
        PROBE_RATINGS.name: lambda: with_row_numbers(validation, [], "probe_id").select(
            *PROBE_RATINGS.schema.names
        ),
        PACKAGED_RATINGS.name: lambda: with_features(
            job.ratings, job.movies, ["title", "genres"]
        ),
    }
    tables = job.tables(
        **{f"{name}.parquet": builder for name, builder in builders.items()}
    )
    return profile_tables(dict(zip(builders, tables, strict=True)))


def _rejected_ratings(lines: DataFrame) -> DataFrame:
    return lines.filter("status != 'ok'").selectExpr(
        "'ratings' AS export", "file_name", "raw_line", "status AS reason"
    )


def _rejected_movies(lines: DataFrame) -> DataFrame:
    rejected = lines.filter("movie_id IS NULL")
    return rejected.selectExpr(
        "'movies' AS export", "file_name", "raw_line", "'bad_id' AS reason"
    )
