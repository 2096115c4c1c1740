"""Ranking metrics for top-k recommendations, using highly rated held-out movies as ground truth."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrate.functions.numbers import to_sql_double_array
from reelrate.operators.lookup import Dimension, attach
from reelrate.sources.tables import IDS, filter_rated

MIN_LIKED_RATING = 4.0


def liked_movies(
    train: DataFrame, held_out: DataFrame, min_rating: float = MIN_LIKED_RATING
) -> DataFrame:
    """Return the distinct recommendable ``(user_id, movie_id)`` pairs rated at least ``min_rating`` in ``held_out``.

    A pair is recommendable if both the user and the movie appear in ``train`` but the pair itself does not.
    """
    train_pairs = filter_rated(train).select(*IDS)
    known_ids = (
        Dimension.stored(train_pairs.select(key).distinct(), key, never_null=IDS)
        for key in IDS
    )
    liked = held_out.filter(F.col("rating") >= min_rating).select(*IDS)
    return (
        attach(liked, *known_ids, how="left_semi")
        .distinct()
        .join(train_pairs.distinct(), list(IDS), "left_anti")
    )


def ranking_metrics(
    recommendations: DataFrame, liked: DataFrame, n_users: int, k: int
) -> DataFrame:
    """Return one row with mean precision, recall and NDCG at ``k``, and the number of distinct movies recommended.

    ``recommendations`` must have ``user_id, place, movie_id`` and ``n_liked``, the user's number of liked movies.
    Each metric is summed over the hits and divided by ``n_users``, so users with no hits need no row.
    """
    ideal_dcg = to_sql_double_array(
        accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1))
    )
    hit_gains = {
        "precision": f"1D / {k}",
        "recall": "1D / n_liked",
        "ndcg": f"1 / log2(place + 1) / element_at({ideal_dcg}, int(least(n_liked, {k})))",
    }
    return recommendations.join(
        liked.withColumn("hit", F.lit(True)), list(IDS), "left"
    ).selectExpr(
        f"{n_users}L AS n_users",
        *(
            f"try_divide(sum(if(hit, {gain}, 0)), {n_users}) AS {name}_at_{k}"
            for name, gain in hit_gains.items()
        ),
        "count(DISTINCT movie_id) AS n_movies",
    )
