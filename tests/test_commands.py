"""Tests for the command-line interface."""

import pandas as pd
import pytest

from reelrate import commands
from reelrate.commands import find_commands, main


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(commands, "get_session", lambda master: spark)


def test_lists_all_commands_with_descriptions(capsys):
    main([])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(find_commands())
    assert all(line.endswith(".") for line in lines)


def test_query_result_is_written_to_output_dir(odd_dir, tmp_path, capsys):
    main(["most_rated_movies", odd_dir, str(tmp_path / "top"), "--set", "k=3"])
    assert sorted(pd.read_parquet(tmp_path / "top").place) == [1, 2, 3]
    assert "296" in capsys.readouterr().out


def test_job_writes_its_tables_to_output_dir(odd_dir, tmp_path):
    main(["ratings_fact_sheet", odd_dir, str(tmp_path)])
    assert {"columns", "totals", "genres", "movies", "rating_values"} <= {
        path.name for path in tmp_path.iterdir()
    }


@pytest.mark.parametrize(
    "line",
    ["nothing x", "genre_counts", "genre_counts x --set k=1", "genre_counts x --set k"],
)
def test_invalid_arguments_exit_with_usage_message(line, capsys):
    with pytest.raises(SystemExit):
        main(line.split())
    assert "usage:" in capsys.readouterr().err
