"""Detect cold-start rows, which can't be scored because a key value is missing from the training data.

Keys are checked individually, not as a composite key, and null is treated as a regular value. Rows are
joined against the unseen values, which are far fewer than the known ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrate.operators.frames import union_all
from reelrate.operators.lookup import Dimension, attach
from reelrate.storage.scratch import materialize


def flag_unseen(df: DataFrame, train_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a boolean ``unseen_<key>`` column per key, true if the row's value does not occur in ``train_df``."""
    combined = train_df.select(*keys, F.lit(True).alias("_trains")).union(
        df.select(*keys, F.lit(False))
    )
    return _add_unseen_flags(df, combined, keys, ~F.bool_or("_trains"))


def keep_known(df: DataFrame, train_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key values all occur in ``train_df``."""
    return (
        flag_unseen(df, train_df, keys).filter(~_any_unseen(keys)).select(*df.columns)
    )


def keep_unseen(df: DataFrame, train_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows with at least one unseen key value, the complement of :func:`keep_known`."""
    return flag_unseen(df, train_df, keys).filter(_any_unseen(keys)).select(*df.columns)


def assign_splits(
    df: DataFrame,
    keys: Sequence[str],
    held_out: Column | str,
    cold: str,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add ``split_name`` to a DataFrame whose ``drawn`` column flags the sampled rows.

    Unsampled rows are labelled "train". A sampled row is labelled ``held_out`` if each of its key values occurs
    in an unsampled row, and ``cold`` otherwise; pass ``cold="train"`` to return cold-start rows to training.

    If sampling scattered each key's rows across partitions, aggregating ``df`` would shuffle a key for nearly every
    row. Pass the original ``source`` to count values there instead; a value is unseen if all its rows were sampled.
    """
    sampled = df.filter("drawn")
    train_df = df.filter("NOT drawn").withColumn("split_name", F.lit("train"))
    if source is None:
        flagged = _add_unseen_flags(sampled, df, keys, F.bool_and("drawn"))
    else:
        sampled = materialize(sampled)
        signed_counts = source.select(*keys, F.lit(1).alias("_sign")).union(
            sampled.select(*keys, F.lit(-1))
        )
        flagged = _add_unseen_flags(sampled, signed_counts, keys, F.sum("_sign") == 0)
    split_name = F.when(_any_unseen(keys), cold).otherwise(held_out)
    return train_df.unionByName(
        flagged.select(*df.columns, split_name.alias("split_name"))
    )


def rows_not_in(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Anti join ``df`` with ``other_df`` on their common columns. Duplicates are preserved."""
    common_cols = [name for name in df.columns if name in other_df.columns]
    if not common_cols:
        raise ValueError("the two tables have no column in common")
    return attach(
        df,
        Dimension.stored(other_df.select(*common_cols).distinct(), *common_cols),
        how="left_anti",
    )


def _any_unseen(keys: Sequence[str]) -> Column:
    return F.expr(" OR ".join(f"`unseen_{key}`" for key in keys))


def _add_unseen_flags(
    df: DataFrame, reference_df: DataFrame, keys: Sequence[str], is_unseen: Column
) -> DataFrame:
    """Group ``reference_df`` by each key and flag the rows whose value satisfies the aggregate ``is_unseen``."""
    flags = {key: f"unseen_{key}" for key in keys}
    per_key = (
        reference_df.groupBy(key).agg(is_unseen.alias(flag))
        for key, flag in flags.items()
    )
    unseen = materialize(union_all(per_key).filter(_any_unseen(keys)))
    dimensions = [
        Dimension(unseen.filter(F.col(flag)).select(key, flag), key)
        for key, flag in flags.items()
    ]
    return attach(df, *dimensions).fillna(False, subset=list(flags.values()))
