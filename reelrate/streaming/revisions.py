"""Convert rating events to a changelog stream, so aggregates over the current ratings reduce to signed sums."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

STATE_SHARDS = 4096

_WITHDRAWN_SENTINEL = "double('-inf')"
# In order of precedence. Nulls are replaced with sentinels, since pandas casts integer columns with nulls to doubles.
_RATING_STATE_FIELDS = {
    "rated_at": f"coalesce(rated_at, {-(2**63)}L)",
    "event_id": "event_id",
    "rating": f"coalesce(rating, {_WITHDRAWN_SENTINEL})",
}


def build_rating_changelog(stream: DataFrame, shards: int = STATE_SHARDS) -> DataFrame:
    """Return ``user_id, movie_id, rating, sign``, with sign 1 for a new current rating and -1 for the one it replaces.

    The current rating of a (user, movie) pair has the latest ``rated_at``, with nulls earliest and ties broken by
    the larger ``event_id``. A withdrawal is an event with a null rating. Stale and duplicate events emit no rows.
    State holds only the current rating of each pair, and events are reduced map-side to limit skew from hot pairs.

    Spark calls Python once per state key, so pairs are hashed into ``shards`` keys, at 40 bytes per pair.
    A micro-batch rewrites every shard it changes, so use enough shards to keep each on the order of ten thousand
    pairs. The shard count must not change for the lifetime of a checkpoint.
    """
    key_cols = ["user_id", "movie_id"]
    value_cols = list(_RATING_STATE_FIELDS)
    state_dtype = np.dtype(
        [
            (name, "<f8" if name == "rating" else "<i8")
            for name in [*key_cols, *value_cols]
        ]
    )

    def keep_latest_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ordered = pa.table(batch).sort_by(
                [(name, "ascending") for name in value_cols]
            )
            latest = ordered.group_by(key_cols, use_threads=False).aggregate(
                [(name, "last") for name in value_cols]
            )
            yield from latest.rename_columns([*key_cols, *value_cols]).cast(
                batch.schema
            ).to_batches()

    def update_shard_state(
        _: tuple, events: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        stored = np.frombuffer(state.get[0] if state.exists else b"", state_dtype)
        incoming = (
            np.rec.fromarrays(
                [pdf[name].values for name in state_dtype.names], state_dtype
            )
            for pdf in events
        )
        rows = np.concatenate([stored, *incoming])
        user_ids, movie_ids, timestamps, event_ids, ratings = (
            rows[name] for name in state_dtype.names
        )
        was_current = np.arange(len(rows)) < len(stored)
        order = np.lexsort(
            (ratings, was_current, event_ids, timestamps, movie_ids, user_ids)
        )
        idx, next_idx = order[:-1], order[1:]
        is_current = np.ones(len(rows), bool)
        is_current[idx] = (user_ids[idx] != user_ids[next_idx]) | (
            movie_ids[idx] != movie_ids[next_idx]
        )
        if (changed := is_current != was_current).any():
            state.update((rows[is_current].tobytes(),))
            columns = {name: rows[name][changed] for name in [*key_cols, "rating"]}
            yield pd.DataFrame(columns | {"sign": np.where(is_current[changed], 1, -1)})

    events_df = stream.selectExpr(
        *key_cols, *(f"{expr} AS {name}" for name, expr in _RATING_STATE_FIELDS.items())
    )
    changelog_df = (
        events_df.mapInArrow(keep_latest_per_key, events_df.schema)
        .withColumn("shard", F.pmod(F.xxhash64(*key_cols), F.lit(shards)))
        .groupBy("shard")
        .applyInPandasWithState(
            update_shard_state,
            "user_id BIGINT, movie_id BIGINT, rating DOUBLE, sign BIGINT",
            "votes BINARY",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    return changelog_df.selectExpr(
        *key_cols, f"nullif(rating, {_WITHDRAWN_SENTINEL}) AS rating", "sign"
    )
