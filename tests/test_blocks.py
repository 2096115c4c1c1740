"""Tests that user blocks match regular joins and aggregations and stay balanced with a skewed user ID."""

from collections import Counter

from pyspark.sql import functions as F

from reelrate.operators.blocks import UserBlocks, in_place
from reelrate.operators.lookup import Dimension
from reelrate.storage.scratch import ScratchSpace

N_ROWS = 12_000


def votes(spark):
    """Generate user-movie pairs in which a third of the rows are duplicates of one pair."""
    columns = (
        "if(id % 3 = 0, 7, id % 400) AS user_id",
        "if(id % 3 = 0, 5, nullif(id % 31, 0)) AS movie_id",
    )
    return spark.range(N_ROWS, numPartitions=12).selectExpr(*columns)


def test_lookups_and_per_user_aggregates_match_dict_reference(at_scale):
    df = votes(at_scale)
    movie_dim = Dimension(
        at_scale.range(20).selectExpr("nullif(id, 0) AS movie_id", "2 * id AS twice"),
        "movie_id",
    )
    user_dim = Dimension(
        at_scale.range(400).selectExpr("int(id) AS user_id", "-id AS negated"),
        "user_id",
    )
    with ScratchSpace(at_scale) as scratch, in_place(at_scale):
        blocks = UserBlocks.of(df, scratch, rows_per_block=1000)
        counted = blocks.with_per_user(
            blocks.attach(movie_dim, user_dim),
            blocks.rows,
            lambda x, by: x.groupBy(by).count(),
        )
        actual = counted.select(
            "user_id", "movie_id", "twice", "negated", "count", "_block"
        ).collect()
    rows = df.collect()
    twice = {movie or None: 2 * movie for movie in range(20)}
    counts = Counter(user for user, _ in rows)
    expected = Counter(
        (user, movie, twice.get(movie), -user, counts[user]) for user, movie in rows
    )
    assert Counter(row[:-1] for row in actual) == expected
    assert max(Counter(row[-1] for row in actual).values()) < N_ROWS / 6
    assert not at_scale.catalog.listTables()


def test_duplicates_are_summed_into_one_row(at_scale):
    with ScratchSpace(at_scale) as scratch:
        blocks = UserBlocks.of(
            votes(at_scale).withColumn("n", F.lit(1)), scratch, summed=["n"]
        )
        actual = blocks.rows.drop("_block").collect()
    assert Counter(actual) == Counter(
        (*pair, n) for pair, n in Counter(votes(at_scale).collect()).items()
    )
