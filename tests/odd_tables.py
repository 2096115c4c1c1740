"""Small tables of edge-case rows. All titles, IDs and malformed lines are synthetic test data."""

from __future__ import annotations

import random
from collections.abc import Sequence
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from reelrate.sources import tables

LARGEST_ID = 2**63 - 1
TITLES = [
    None,
    "",
    "No Year",
    "Empty ()",
    " (1999)",
    "Glued(1999)",
    "About (c. 1950)",
    "Dash (2001–2003)",
    "Recut (2002) [long]",
    "Long Number (19999)",
    "Series (2001-2003)",
    "Open ( 2007 - )",
    "\t Padded (1999)\u3000\u00a0",
    "Two (1980) (1932)",
    '"Quoted": Part::2 (1998)',
    "Ancient (7)",
    "Future (2150)",
    "Жув e\u0301 \U0001f39e (1987)",
]
GENRES = [
    None,
    "",
    "(no genres listed)",
    "(no genres listed)|Drama",
    "Drama",
    "drama",
    "Drama ",
    "Drama|Drama|",
    "Docudrama|Dark Comedy",
    "Comedy|Romance",
    "Romance|Comedy",
    "|Thriller",
    "Épopée|Thriller",
]
MALFORMED_RATING_LINES = [
    "",
    "user::movie::rating::seconds",
    "1::2::3",
    "1::2::3::4::web",
    "1,2,3,4",
    "1::2::NA::4",
    "1::2::NaN::4",
    "1::2::-1::4",
    "1::2::3,5::4",
    "1::2::3.::4",
    "1::2::.5::4",
    "1::2::1e0::4",
    " 1::2::3::4",
    "1:::2::3::4",
    "::::::",
    "\u0661::2::3::4",
    "1234567890123456789::2::3::4",
    "1::2::3::12345678901",
    "1::2::5.5::4",
]
EDGE_CASE_RATING_LINES = [
    "007::0296::4.50::0000000001",
    "999999999999999999::3::0::9999999999",
]
MALFORMED_MOVIE_LINES = [
    "",
    "movie::title::genres",
    "m5::Bad (1990)::Drama",
    "3",
    "4::Short",
    "5::A (1950)::b::c",
    "006:::x",
]


def write_tables(data_dir: Path, **rows: Sequence[tuple]) -> str:
    """Write each list of rows to a Parquet table named after its keyword and return the directory path."""
    data_dir.mkdir(exist_ok=True)
    for name, table_rows in rows.items():
        schema = to_arrow_schema(getattr(tables, name.upper()).schema)
        records = [dict(zip(schema.names, row, strict=True)) for row in table_rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rated(data_dir: str, table: str = "ratings") -> pd.DataFrame:
    """Read a table into pandas, dropping rows with a null rating."""
    return pd.read_parquet(f"{data_dir}/{table}.parquet").dropna(subset="rating")


def make_edge_case_rows() -> dict[str, list[tuple]]:
    """Generate rows for all seven tables. Duplicates of a single row make up a third of each ratings table."""
    rng = random.Random(7)
    movie_ids = [296, *range(1, 80), 2**40, LARGEST_ID, -3]
    user_ids = [41, *range(100, 160), 2**35, LARGEST_ID, -8]
    movies = [
        (movie_id, TITLES[-1 - index % len(TITLES)], GENRES[(index + 7) % len(GENRES)])
        for index, movie_id in enumerate([*movie_ids[:70], *movie_ids[-3:], 5000])
    ]

    def make_rating() -> tuple:
        user = rng.choice(
            [41, rng.choice(user_ids), rng.choice(user_ids), rng.randrange(1000, 9000)]
        )
        movie = (
            rng.choice([296, rng.choice(movie_ids)])
            if rng.random() < 0.97
            else rng.randrange(6000, 9000)
        )
        stars = rng.randint(2 + movie % 3, 7 + user % 4) / 2
        rating = (
            stars
            if rng.random() < 0.93
            else rng.choice([None, None, 0.0, -1.0, 3.25, 5.5, 10.0, 1.1])
        )
        week = 820_000_000 + rng.randrange(60) * 7_000_000
        rated_at = (
            week
            if rng.random() < 0.93
            else rng.choice([None, 0, 9_999_999_999, rng.randrange(3_000_000_000)])
        )
        return user, movie, rating, rated_at

    def make_skewed_ratings(count: int) -> list[tuple]:
        rows = [make_rating() for _ in range(count)] + [(41, 296, 4.0, 978_307_199)] * (
            count // 2
        )
        return rng.sample(rows, len(rows))

    ratings = make_skewed_ratings(4000) + [
        (41, movie_id, 3.0, 900_000_000) for movie_id in movie_ids
    ]
    events = []
    for event_id in range(1500):
        user, movie, rating, rated_at = rng.choice([make_rating(), rng.choice(ratings)])
        logged_at = min(
            (rated_at or 0) + rng.choice([0, 5, 86_400, 86_401, 9_000_000]),
            9_999_999_999,
        )
        events.append(
            (
                event_id - 5,
                user,
                movie,
                rng.choice([rating, rating, 2.0, None]),
                rated_at,
                logged_at,
            )
        )
    lines = (
        ["::".join(map(str, row)) for row in make_skewed_ratings(3000)]
        + MALFORMED_RATING_LINES
        + EDGE_CASE_RATING_LINES
    )
    movie_lines = [
        f"{movie_id}::{title or ''}::{genres or ''}"
        for movie_id, title, genres in movies + movies[:3]
    ]
    movie_metadata = {movie_id: rest for movie_id, *rest in movies}
    return {
        "ratings": ratings,
        "movies": movies,
        "probe_ratings": [
            (probe_id, *row) for probe_id, row in enumerate(make_skewed_ratings(600))
        ],
        "rating_feed": events + events[:40] + [events[77]] * 750,
        "packaged_ratings": [
            (
                *row,
                *(
                    movie_metadata.get(row[1], (None, None))
                    if rng.random() < 0.95
                    else rng.choice(movies)[1:]
                ),
            )
            for row in make_skewed_ratings(3000)
        ],
        "rating_lines": [
            (rng.choice(["a.dat", "b c+%20=.dat", "007"]), line) for line in lines
        ]
        + [("junk.dat", "")],
        "movie_lines": [
            ("movies.dat", line) for line in movie_lines + MALFORMED_MOVIE_LINES
        ],
    }
