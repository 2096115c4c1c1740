"""Tests for the auxiliary outputs of jobs, and for restarts leaving results and outputs unchanged."""

import re
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import pandas as pd
import pytest

from reelrate import sql_fragments as sql
from reelrate.plans.comparisons import (
    four_effect_run,
    model_comparison_run,
    packaged_comparison_run,
    report_results_run,
    split_sensitivity_run,
)
from reelrate.plans.export import (
    export_to_tables,
    load_ratings_export,
    prepare_train_validation,
)
from reelrate.plans.reports import exploration_report, ratings_range_audit
from reelrate.plans.saved_models import compare_models, score_saved_models
from reelrate.plans.training import (
    fit_age_model,
    fit_week_genre_model,
    load_model,
    predict_age_model,
    tune_then_test,
)
from reelrate.plans.updates import (
    CurrentRatings,
    ModelHistory,
    merge_rating_feed,
    refresh_movie_user_model,
)
from reelrate.queries.genres_sql import TOP_GENRES_BY_MEAN
from reelrate.queries.tuning import penalty_sweep_movie_user
from reelrate.sources.tables import RATING_FEED, RATINGS
from reelrate.storage.versioned import version_path
from reelrate.streaming.scoring import stream_predict_ratings
from tests.compare import assert_same_table, run_sql, get_reference_sql
from tests.odd_tables import make_edge_case_rows, read_rated, write_tables
from tests.stops import stopped_at


def read_output(folder: Path, name: str) -> pd.DataFrame:
    return pd.read_parquet(folder / name)


@contextmanager
def keeping_files(folder: Path):
    """Assert that the block does not modify the existing Parquet files in the folder."""
    mtimes = {path: path.stat().st_mtime_ns for path in folder.rglob("*.parquet")}
    yield
    assert mtimes and mtimes == {path: path.stat().st_mtime_ns for path in mtimes}


def stop_and_restart(
    spark, job, data_dir: str, folder: Path, step: str, occurrence: int = 1
) -> pd.DataFrame:
    with stopped_at(step, occurrence):
        job(spark, data_dir, str(folder))
    with keeping_files(folder):
        result = job(spark, data_dir, str(folder)).toArrow()
    assert_same_table(result, run_sql(get_reference_sql(job), data_dir))
    return result.to_pandas()


def test_every_line_is_loaded_or_quarantined(spark, odd_dir, tmp_path):
    loaded = stop_and_restart(
        spark, load_ratings_export, odd_dir, tmp_path, "joined_ratings"
    )
    quarantine = read_output(tmp_path, "quarantine")
    assert len(loaded) + (quarantine.export == "ratings").sum() == len(
        read_output(Path(odd_dir), "rating_lines.parquet")
    )
    reasons = {
        (row.export, row.raw_line): row.reason for row in quarantine.itertuples()
    }
    assert reasons["ratings", ""] == "field_count"
    assert reasons["ratings", "1::2::NA::4"] == "bad_number"
    assert reasons["ratings", "1::2::5.5::4"] == "off_scale"
    assert reasons["movies", "movie::title::genres"] == "bad_id"


def test_tuning_on_converted_tables_matches_raw_export(spark, odd_dir, tmp_path):
    export_to_tables(spark, odd_dir, str(tmp_path))
    probe_ids = read_output(tmp_path, "probe_ratings.parquet").probe_id
    assert sorted(probe_ids) == list(range(1, len(probe_ids) + 1))
    best = penalty_sweep_movie_user(spark, str(tmp_path)).where("is_best").first()
    expected = (
        run_sql(get_reference_sql(model_comparison_run), odd_dir)
        .sort_by("run_order")
        .to_pylist()[-1]
    )
    assert (best.penalty, best.rmse) == pytest.approx(
        (expected["penalty"], expected["rmse"])
    )


def test_train_validation_split_reports_coverage_and_ranges(spark, odd_dir, tmp_path):
    split = stop_and_restart(
        spark, prepare_train_validation, odd_dir, tmp_path, "coverage"
    )
    assert list(read_output(tmp_path, "coverage").iloc[0]) == [
        (split.split_name == "validation").sum(),
        0,
    ]
    ranges = read_output(tmp_path, "ranges").set_index("measure")
    for measure in ("rating", "release_year", "rating_year"):
        assert list(ranges.loc[measure, ["q1", "q2", "q3"]]) == list(
            split[measure].quantile([0.25, 0.5, 0.75])
        )


@pytest.mark.parametrize(
    ("job", "settings"),
    [
        (model_comparison_run, {"seed": 9, "share": 0.25, "grid": [1, 30]}),
        (report_results_run, {"seed": 9, "share": 0.25, "grid": [1, 30]}),
        (packaged_comparison_run, {"seed": 9, "share": 0.25, "grid": [1, 30]}),
        (four_effect_run, {"seed": 9, "share": 0.25, "penalty": 2}),
        (penalty_sweep_movie_user, {"grid": [1, 30]}),
    ],
)
def test_custom_settings_match_reference_sql(spark, odd_dir, job, settings):
    statement = (
        get_reference_sql(job)
        .replace(sql.PENALTY_GRID, "[1, 30]")
        .replace("[5.5]", "[2]")
    )
    statement = re.sub(
        r"concat_ws\('\|', \d+",
        "concat_ws('|', 9",
        re.sub(r"\d+\) AS drawn", "4) AS drawn", statement),
    )
    assert_same_table(
        job(spark, odd_dir, **settings).toArrow(), run_sql(statement, odd_dir)
    )


def test_split_sensitivity_records_settings_and_rejects_changed_settings(
    spark, tmp_path
):
    export_dir = write_tables(
        tmp_path / "export", rating_lines=make_edge_case_rows()["rating_lines"]
    )
    output_dir = tmp_path / "out"
    settings = {"seeds": [-3], "percentages": [50, 100], "grid": [2, 40], "penalty": 2}
    half_holdout, full_holdout = sorted(
        split_sensitivity_run(spark, export_dir, str(output_dir), **settings).collect()
    )
    assert full_holdout == (
        -3,
        100,
        half_holdout.train_rows + half_holdout.validation_rows,
        0,
        None,
        None,
        None,
        None,
    )
    curve = (
        read_output(output_dir, "tuning_curves")
        .query("holdout_percent == 50")
        .set_index("penalty")
        .rmse
    )
    assert (half_holdout.best_penalty, half_holdout.best_rmse) == (
        curve.idxmin(),
        curve.min(),
    )
    assert half_holdout.fixed_rmse == pytest.approx(curve[2])
    assert [list(grid) for grid in read_output(output_dir, "results").grid] == [
        [2, 40]
    ] * 2
    assert set(read_output(output_dir, "quarantine").reason) == {
        "bad_number",
        "field_count",
        "off_scale",
    }
    with pytest.raises(ValueError, match="use a new folder"):
        split_sensitivity_run(
            spark, export_dir, str(output_dir), **settings | {"seeds": [3]}
        )


def test_saved_models_score_without_training_data_and_stay_unchanged(
    spark, odd_dir, tmp_path
):
    model_dirs = [str(tmp_path / "models" / name) for name in ("age", "week")]
    fit_age_model(spark, odd_dir, model_dirs[0])
    with stopped_at("week/model"):
        fit_week_genre_model(spark, odd_dir, model_dirs[1])
    with pytest.raises(FileNotFoundError, match=model_dirs[1]):
        compare_models(spark, model_dirs, odd_dir)
    fit_week_genre_model(spark, odd_dir, model_dirs[1])

    new_session = spark.newSession()
    other_tables = {
        name: rows for name, rows in make_edge_case_rows().items() if name != "ratings"
    }
    no_ratings_dir = write_tables(tmp_path / "data", **other_tables)
    with keeping_files(tmp_path / "models"):
        comparison = compare_models(
            new_session, model_dirs, no_ratings_dir, str(tmp_path / "out")
        ).toArrow()
        for job in (predict_age_model, stream_predict_ratings):
            predictions = job(new_session, no_ratings_dir, model_dir=model_dirs[0])
            assert_same_table(
                predictions.toArrow(), run_sql(get_reference_sql(job), odd_dir)
            )
    assert_same_table(
        comparison, run_sql(get_reference_sql(score_saved_models), odd_dir)
    )
    is_scored = read_output(tmp_path / "out", "predictions").prediction.notna()
    assert [is_scored.sum(), (~is_scored).sum()] == list(
        comparison.to_pandas()[["n_scored", "n_unscored"]].sum()
    )
    with pytest.raises(ValueError, match=re.escape("not movie+user+age")):
        predict_age_model(new_session, no_ratings_dir, model_dir=model_dirs[1])


def test_saved_tuned_model_is_refitted_on_ratings_and_probe(spark, odd_dir, tmp_path):
    penalty = tune_then_test(spark, odd_dir, str(tmp_path)).first().penalty
    labelled_sql = f"(FROM {sql.TRAIN} UNION ALL BY NAME FROM {sql.LABELLED_PROBE})"
    terms_sql = sql.model_terms(labelled_sql, sql.MOVIE_USER).replace(
        "[5.5]", f"[{penalty}]"
    )
    assert_same_table(
        load_model(spark, str(tmp_path)).terms().toArrow(), run_sql(terms_sql, odd_dir)
    )


def test_model_comparison(spark, small_dir, tmp_path):
    leaderboard = stop_and_restart(
        spark, model_comparison_run, small_dir, tmp_path, "leaderboard"
    ).set_index("model")
    curve = read_output(tmp_path, "tuning_curve")
    assert len(curve) == 41
    assert (
        list(curve[curve.is_best].rmse)
        == [curve.rmse.min()]
        == [leaderboard.rmse["tuned:movie+user"]]
    )
    top_effects = read_output(tmp_path, "top_movie_effects").sort_values("place")
    assert (
        list(top_effects.place) == list(range(1, 11))
        and top_effects.effect.round(9).is_monotonic_decreasing
    )


def test_report_results(spark, odd_dir, tmp_path):
    rmse_by_model = (
        stop_and_restart(spark, report_results_run, odd_dir, tmp_path, "catalogue")
        .set_index("model")
        .rmse
    )
    verdict = read_output(tmp_path, "verdict").iloc[0]
    assert (
        verdict.every_model_beats_mean
        == (rmse_by_model.drop("mean") < rmse_by_model["mean"]).all()
    )
    assert verdict.best_rmse == rmse_by_model.min() == rmse_by_model[verdict.best_model]
    train = read_output(tmp_path, "split/split_name=train")
    assert dict(read_output(tmp_path, "range_checks").to_numpy()) == {
        "off_scale": 0,
        "rating_year_range": (train.rating_year > 2009).sum(),
        "release_year_range": (~train.release_year.dropna().between(1915, 2009)).sum(),
    }


def test_four_effects(spark, small_dir, tmp_path):
    result = stop_and_restart(
        spark, four_effect_run, small_dir, tmp_path, "predictions"
    ).iloc[0]
    train = read_output(tmp_path, "split/split_name=train")
    assert len(read_output(tmp_path, "predictions")) == result.validation_rows
    overview = read_output(tmp_path, "training_overview").iloc[0]
    assert (overview.n_rows, overview.n_users) == (
        result.train_rows,
        train.user_id.nunique(),
    )
    assert overview.whole_star_share == pytest.approx((train.rating % 1 == 0).mean())
    assert (
        read_output(tmp_path, "genre_totals").drama[0]
        == train.genres.str.contains("Drama", na=False).sum()
    )
    assert sorted(read_output(tmp_path, "most_rated_movies").n_rows) == sorted(
        train.movie_id.value_counts().head(10)
    )


def test_packaged_comparison(spark, small_dir, tmp_path):
    stop_and_restart(
        spark, packaged_comparison_run, small_dir, tmp_path, "tuning_curve"
    )
    ratings = read_rated(small_dir, "packaged_ratings").dropna(subset="rated_at")
    n_split_rows = sum(
        len(read_output(tmp_path, f"split/split_name={name}"))
        for name in ("train", "test")
    )
    expected = [
        ratings.user_id.nunique(),
        ratings.movie_id.nunique(),
        len(ratings) - n_split_rows,
    ]
    assert list(read_output(tmp_path, "counts").iloc[0]) == expected


def test_exploration_summaries(spark, odd_dir, tmp_path):
    stop_and_restart(spark, exploration_report, odd_dir, tmp_path, "moments")
    ratings = read_rated(odd_dir)
    counts = read_output(tmp_path, "counts").iloc[0]
    assert list(counts) == [
        len(ratings),
        ratings.user_id.nunique(),
        ratings.movie_id.nunique(),
        12,
    ]
    assert list(read_output(tmp_path, "moments").iloc[0]) == pytest.approx(
        list(ratings.rating.agg(["size", "mean", "std"]))
    )
    ranges = read_output(tmp_path, "ranges").set_index("measure")
    assert list(ranges.loc["rating", ["q1", "q2", "q3"]]) == list(
        ratings.rating.quantile([0.25, 0.5, 0.75])
    )
    assert_same_table(
        spark.read.parquet(str(tmp_path / "top_genres")).toArrow(),
        run_sql(TOP_GENRES_BY_MEAN, odd_dir),
    )


def test_audit_lists_failed_checks_per_row(spark, odd_dir, tmp_path):
    counts = dict(ratings_range_audit(spark, odd_dir, str(tmp_path)).collect())
    assert (
        Counter(read_output(tmp_path, "failing_rows").failed_checks.explode()) == counts
    )


def test_interrupted_merge_preserves_latest_version_and_resumes(
    spark, odd_dir, tmp_path
):
    with stopped_at("changes/", 2):
        merge_rating_feed(spark, odd_dir, str(tmp_path))
    current = CurrentRatings(spark, str(tmp_path / "current_ratings"))
    batch_ends = pd.read_parquet(version_path(f"{tmp_path}/deliveries", 1)).ends[0]
    processed_feed_sql = f"(SELECT * FROM rating_feed WHERE logged_at < {batch_ends[current.table.latest_version() - 1]})"
    statement = get_reference_sql(merge_rating_feed)
    assert_same_table(
        current.read().toArrow(),
        run_sql(statement.replace("rating_feed", processed_feed_sql), odd_dir),
    )

    with keeping_files(tmp_path):
        assert_same_table(
            merge_rating_feed(spark, odd_dir, str(tmp_path)).toArrow(),
            run_sql(statement, odd_dir),
        )
    replay_version = current.table.latest_version() + 1
    current.apply(replay_version, RATING_FEED.read(spark, odd_dir))
    assert current.table.changes.read([replay_version]).isEmpty()


def test_delete_supersedes_older_rating_arriving_in_later_run(spark, tmp_path):
    ratings = [(1, 1, 3.0, 10), (1, 2, 2.0, 10), (1, 2, 4.0, 10)]
    initial_events = [(7, 1, 1, None, 30, 100)]
    data_dir = write_tables(
        tmp_path / "data", ratings=ratings, rating_feed=initial_events
    )
    assert merge_rating_feed(spark, data_dir, str(tmp_path / "out")).collect() == [
        (1, 2, 4.0, 10, None)
    ]
    write_tables(
        tmp_path / "data",
        rating_feed=[*initial_events, (8, 1, 1, 5.0, 20, 200), (9, 1, 2, 1.0, 10, 200)],
    )
    assert merge_rating_feed(spark, data_dir, str(tmp_path / "out")).collect() == [
        (1, 2, 1.0, 10, 9)
    ]


@pytest.mark.parametrize("job", [merge_rating_feed, refresh_movie_user_model])
def test_incremental_run_ingests_new_events_at_last_processed_timestamp(
    spark, tmp_path, job
):
    events = [
        (1, 1, 2, 4.0, 90, 100),
        (2, 1, 3, 1.0, 90, 100),
        (3, 1, 4, 2.0, 90, 100),
        (4, 1, 5, 5.0, 90, 101),
    ]
    data_dir = write_tables(tmp_path / "data", ratings=[(1, 1, 3.0, 10)])
    for n_events in (1, 2, 4):
        write_tables(tmp_path / "data", rating_feed=events[:n_events])
        assert_same_table(
            job(spark, data_dir, str(tmp_path / "out")).toArrow(),
            run_sql(get_reference_sql(job), data_dir),
        )


@pytest.mark.parametrize(
    ("job", "step"),
    [(merge_rating_feed, "changes/"), (refresh_movie_user_model, "models/")],
)
def test_result_with_late_arriving_files_matches_full_recompute(
    spark, tmp_path, job, step
):
    data_dir = write_tables(tmp_path / "data", ratings=[(1, 1, 3.0, 10)])
    output_dir = str(tmp_path / "out")
    Path(RATING_FEED.path(data_dir)).mkdir()

    def write_feed_file(name: str, *events: tuple) -> None:
        staged_path = Path(
            RATING_FEED.path(write_tables(tmp_path / "staging", rating_feed=events))
        )
        Path(RATING_FEED.path(data_dir), f"{name}.parquet").write_bytes(
            staged_path.read_bytes()
        )

    write_feed_file("first", (1, 1, 2, 4.0, 90, 100))
    job(spark, data_dir, output_dir)
    write_feed_file(
        "late {1} 5%20",
        (2, 1, 3, 1.0, 90, 99),
        (3, 2, 3, 2.0, 40, 50),
        (1, 1, 2, 4.0, 90, 100),
    )
    with stopped_at(step):
        job(spark, data_dir, output_dir)
    write_feed_file("later still", (4, 1, 1, 5.0, 20, 20))
    assert_same_table(
        job(spark, data_dir, output_dir).toArrow(),
        run_sql(get_reference_sql(job), data_dir),
    )
    paths_before = sorted(Path(output_dir).rglob("*"))
    job(spark, data_dir, output_dir)
    assert sorted(Path(output_dir).rglob("*")) == paths_before


def test_interrupted_refresh_processes_events_exactly_once(spark, odd_dir, tmp_path):
    stop_and_restart(spark, refresh_movie_user_model, odd_dir, tmp_path, "models/", 3)
    history = ModelHistory(str(tmp_path), RATINGS.read(spark, odd_dir))
    assert len(history.versions()) == 4
    history.apply(history.versions()[-1] + 1, RATING_FEED.read(spark, odd_dir))
    assert_same_table(
        history.latest().terms().toArrow(),
        run_sql(get_reference_sql(refresh_movie_user_model), odd_dir),
    )
