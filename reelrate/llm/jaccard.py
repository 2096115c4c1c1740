"""Exact Jaccard similarity self-join on word shingles, using prefix filtering.

Based on Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection". When every set is sorted
rarest shingle first, two similar sets must share a shingle in their short prefixes. The prefixes are joined,
candidate pairs are pruned by the length, positional and suffix filters, and each remaining pair is verified once.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrate.llm.components import connected_components, with_component
from reelrate.llm.inputs import deduplicate_by_id
from reelrate.llm.shingles import build_rare_first_sets
from reelrate.storage.scratch import ScratchSpace

_SUFFIX_FILTER_DEPTH = 2
_ANCHOR_LINKS = 8  # minimum degree for a set to act as the anchor of its neighbours
_PAIR = ["doc_id", "other_id"]
# Grouping key for classes of prefix rows. The class count depends on text length, not on the number of duplicates.
_CLASS = ["token", "anchor", "n_shingles", "beyond"]


def group_near_duplicates(
    docs: DataFrame, n: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster near-duplicate documents by ``text`` and return ``doc_id, n_shingles, component_id, kept`` for each.

    Two documents are linked when the Jaccard similarity of their ``n``-word shingle sets is greater than or
    equal to ``threshold``. ``component_id`` is the smallest id in the connected component, and that document
    is marked ``kept``. A text with fewer than ``n`` words is a single shingle; a null or blank text has no
    shingles and is never linked. Texts are not truncated, and other columns are ignored. Rows with a null
    ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``.

    The first pass compares each set only with the hub (most central set) of each of its prefix shingles, which
    connects a large cluster of near duplicates in linear work. The full join then skips pairs that are already
    connected, and prunes pairs between large clusters by comparing their anchors.
    """
    share = Fraction(str(threshold))
    with ScratchSpace(docs.sparkSession) as scratch:
        members, sets = build_rare_first_sets(_texts(docs), n, share, scratch)
        checked_pairs = scratch.store(
            _verified(_get_hub_pairs(sets, share, scratch), sets, share)
        )
        components = connected_components(checked_pairs.filter("linked").select(_PAIR))

        prefixes = _get_cross_component_prefixes(
            with_component(sets, "doc_id", components, "component"), share, scratch
        )
        if not prefixes.isEmpty():
            anchored_prefixes = scratch.store(
                _with_anchors(prefixes, checked_pairs.filter("linked"), scratch)
            )
            unchecked_pairs = _get_pairs_by_anchor_class(
                anchored_prefixes, sets, share, scratch
            ).join(checked_pairs, _PAIR, "left_anti")
            new_links = scratch.store(
                _verified(unchecked_pairs, sets, share).filter("linked").select(_PAIR)
            )
            if not new_links.isEmpty():
                components = connected_components(components.union(new_links))
        clustered_docs = with_component(
            scratch.keep(members), "representative", components
        )
    return clustered_docs.select(
        "doc_id", "n_shingles", "component_id", F.expr("doc_id = component_id AS kept")
    )


def find_similar_pairs(
    docs: DataFrame, n: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return all :func:`group_near_duplicates` links between distinct sets, and the document-to-set mapping.

    The first DataFrame has ``doc_id, other_id, jaccard`` for pairs of representatives, smaller id first. The
    second has ``doc_id, n_shingles, representative`` for all documents. The pair count is quadratic in cluster
    size, so prefer :func:`group_near_duplicates` unless the individual links are needed.
    """
    share = Fraction(str(threshold))
    with ScratchSpace(docs.sparkSession) as scratch:
        members, sets = build_rare_first_sets(_texts(docs), n, share, scratch)
        prefixes = _get_cross_component_prefixes(
            sets.withColumn("component", F.col("doc_id")), share, scratch
        )
        links = _verified(
            _get_candidate_pairs(_join_across_components(prefixes), share), sets, share
        ).filter("linked")
        return scratch.keep(links.select(*_PAIR, "jaccard")), scratch.keep(members)


def _texts(docs: DataFrame) -> DataFrame:
    return deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), "text"), "doc_id"
    )


def _explode_prefix_tokens(sets: DataFrame, share: Fraction) -> DataFrame:
    """Explode each set into one row per prefix token.

    ``shared`` is the length of the set's ``tokens`` array, and ``remaining`` counts the tokens from this one onward.
    """
    min_overlap_sql = f"int((n_shingles * {share.numerator} + {share.denominator - 1}) div {share.denominator})"
    prefix = F.expr(f"slice(tokens, 1, size(tokens) - {min_overlap_sql} + 1)")
    return (
        sets.withColumns({"shared": F.size("tokens"), "tokens": prefix})
        .select("*", F.posexplode("tokens").alias("position", "token"))
        .withColumn("remaining", F.col("shared") - F.col("position"))
        .drop("tokens", "position")
    )


def _centrality() -> Column:
    """Return a score that is highest for the set with the fewest rarer shingles: the original among near duplicates."""
    return F.col("remaining") / F.col("n_shingles")


def _meets_threshold(overlap: Column, sizes: Column, share: Fraction) -> Column:
    """Return whether two sets with combined size ``sizes`` and the given ``overlap`` meet the Jaccard threshold."""
    return (
        overlap.cast("long") * (share.numerator + share.denominator)
        >= sizes * share.numerator
    )


def _min_overlap(sizes: Column, share: Fraction) -> Column:
    """Return the smallest overlap that satisfies :func:`_meets_threshold`."""
    divisor = share.numerator + share.denominator
    return F.call_function("div", sizes * share.numerator + divisor - 1, F.lit(divisor))


def _passes_filters(share: Fraction) -> Column:
    """Return whether prefix rows ``x`` and ``y`` pass the length and positional filters.

    A similar pair always passes at its first common token, because none of its overlap precedes that token.
    """
    sizes = F.col("x.n_shingles"), F.col("y.n_shingles")
    length_filter = (
        F.least(*sizes) * share.denominator >= F.greatest(*sizes) * share.numerator
    )
    return length_filter & _meets_threshold(
        F.least("x.remaining", "y.remaining"), sizes[0] + sizes[1], share
    )


def _ordered_pair(left_col: str, right_col: str) -> list[Column]:
    return [
        F.least(left_col, right_col).alias("doc_id"),
        F.greatest(left_col, right_col).alias("other_id"),
    ]


def _get_candidate_pairs(joined_prefixes: DataFrame, share: Fraction) -> DataFrame:
    """Return the distinct document pairs whose joined prefix rows pass the length and positional filters."""
    return (
        joined_prefixes.filter(_passes_filters(share))
        .select(_ordered_pair("x.doc_id", "y.doc_id"))
        .distinct()
    )


def _get_hub_pairs(
    sets: DataFrame, share: Fraction, scratch: ScratchSpace
) -> DataFrame:
    prefixes = _explode_prefix_tokens(sets, share)
    hub = F.max(F.struct(_centrality(), "doc_id", "n_shingles", "remaining"))
    shared_tokens = (
        prefixes.groupBy("token")
        .agg(hub.alias("hub"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    hubs = scratch.store(
        shared_tokens.select("token", "hub.doc_id", "hub.n_shingles", "hub.remaining")
    )
    return _get_candidate_pairs(
        prefixes.alias("x")
        .join(hubs.alias("y"), "token")
        .filter("x.doc_id != y.doc_id"),
        share,
    )


def _get_cross_component_prefixes(
    sets: DataFrame, share: Fraction, scratch: ScratchSpace
) -> DataFrame:
    """Return the prefix rows that could link a set to another ``component``, with each token's ``main`` component."""
    prefixes = _explode_prefix_tokens(sets, share)
    cross_component_tokens = scratch.store(
        prefixes.groupBy("token")
        .agg(
            F.max_by("component", _centrality()).alias("main"),
            F.min("n_shingles").alias("smallest"),
            (F.min("component") != F.max("component")).alias("contested"),
        )
        .filter("contested")
    )
    can_match = _meets_threshold(
        F.col("remaining"), F.col("n_shingles") + F.col("smallest"), share
    )
    return scratch.store(
        prefixes.join(cross_component_tokens, "token")
        .filter(can_match)
        .drop("smallest", "contested")
    )


def _join_across_components(rows: DataFrame) -> DataFrame:
    """Self-join prefix rows on token as ``x`` and ``y``, keeping pairs from different components.

    Rows in a token's main component are excluded from the left side, so they are never joined to each other.
    """
    joined_prefixes = (
        rows.filter("component != main").alias("x").join(rows.alias("y"), "token")
    )
    return joined_prefixes.filter("y.component = y.main OR x.component < y.component")


def _with_anchors(
    rows: DataFrame, links: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Add each set's ``anchor`` and ``beyond``, the number of its tokens that are not in the anchor.

    The anchor is the highest-degree neighbour with at least ``_ANCHOR_LINKS`` links, or else the set itself.
    """
    edges = links.selectExpr("doc_id", "other_id AS anchor", "overlap").union(
        links.select(*_PAIR[::-1], "overlap")
    )
    anchors = scratch.store(
        edges.groupBy("anchor").count().filter(F.col("count") >= _ANCHOR_LINKS)
    )
    best_anchor = F.max(F.struct("count", "anchor", "overlap")).alias("best")
    doc_anchors = scratch.store(
        edges.join(anchors, "anchor").groupBy("doc_id").agg(best_anchor)
    )
    return rows.join(doc_anchors, "doc_id", "left").selectExpr(
        *rows.columns,
        "coalesce(best.anchor, doc_id) AS anchor",
        "coalesce(shared - best.overlap, 0) AS beyond",
    )


def _get_pairs_by_anchor_class(
    rows: DataFrame, sets: DataFrame, share: Fraction, scratch: ScratchSpace
) -> DataFrame:
    """Return cross-component candidate pairs, pruning class pairs whose anchors overlap too little.

    The overlap of two sets is at most the overlap of their anchors plus the tokens each has outside its anchor.
    """
    aggregations = (
        F.max("remaining").alias("remaining"),
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("members"),
    )
    classes = scratch.store(
        rows.groupBy(*_CLASS, "component", "main").agg(*aggregations)
    )
    class_pairs = _join_across_components(classes).filter(_passes_filters(share))
    both_singletons = F.expr("x.members = 1 AND y.members = 1")
    class_keys = {
        side: F.struct("token", *(f"{side}.{name}" for name in _CLASS[1:]))
        for side in "xy"
    }
    min_anchor_overlap = _min_overlap(
        F.expr("x.n_shingles + y.n_shingles"), share
    ) - F.expr("x.beyond + y.beyond")
    multi_member_pairs = scratch.store(
        class_pairs.filter(~both_singletons).select(
            *_ordered_pair("x.anchor", "y.anchor"),
            *(key.alias(f"{side}_class") for side, key in class_keys.items()),
            min_anchor_overlap.alias("needed"),
        )
    )
    anchor_overlaps = _with_overlap(
        multi_member_pairs.groupBy(_PAIR).agg(F.min("needed").alias("least")),
        sets,
        F.col("least"),
    )
    candidate_class_pairs = multi_member_pairs.join(
        scratch.store(anchor_overlaps.select(*_PAIR, "overlap")), _PAIR
    ).filter("overlap >= needed")
    member_pairs = candidate_class_pairs.select("x_class", "y_class")
    for side in class_keys:
        member_pairs = member_pairs.join(
            rows.withColumn(f"{side}_class", F.struct(*_CLASS)).alias(side),
            f"{side}_class",
        )
    return scratch.store(
        _get_candidate_pairs(class_pairs.filter(both_singletons), share)
        .union(_get_candidate_pairs(member_pairs, share))
        .distinct()
    )


def _with_overlap(pairs: DataFrame, sets: DataFrame, needed: Column) -> DataFrame:
    """Add each pair's summed ``sizes`` and its ``overlap``, which is null if the suffix bound is below ``needed``."""

    @F.arrow_udf("BIGINT")
    def overlap_udf(
        left_tokens: pa.Array, right_tokens: pa.Array, min_overlaps: pa.Array
    ) -> pa.Array:
        triples = zip(left_tokens, right_tokens, min_overlaps.to_numpy())
        return pa.array(
            (
                _compute_overlap(x.values.to_numpy(), y.values.to_numpy(), k)
                for x, y, k in triples
            ),
            pa.int64(),
        )

    return (
        pairs.join(sets, "doc_id")
        .join(sets.toDF("other_id", "other_shingles", "other_tokens"), "other_id")
        .withColumn("sizes", F.col("n_shingles") + F.col("other_shingles"))
        # Mark the UDF nondeterministic so the optimizer doesn't duplicate the call in a filter on its result.
        .withColumn(
            "overlap",
            overlap_udf.asNondeterministic()("tokens", "other_tokens", needed),
        )
    )


def _verified(pairs: DataFrame, sets: DataFrame, share: Fraction) -> DataFrame:
    """Verify candidate pairs, adding ``linked`` plus ``overlap`` and ``jaccard`` (null if suffix-filtered)."""
    sizes, overlap = F.col("sizes"), F.col("overlap")
    return _with_overlap(pairs, sets, _min_overlap(sizes, share)).select(
        *_PAIR,
        "overlap",
        (overlap / (sizes - overlap)).alias("jaccard"),
        F.coalesce(_meets_threshold(overlap, sizes, share), F.lit(False)).alias(
            "linked"
        ),
    )


def _compute_overlap(left: np.ndarray, right: np.ndarray, needed: int) -> int | None:
    if overlap_bound(left, right, _SUFFIX_FILTER_DEPTH) < needed:
        return None
    return len(np.intersect1d(left, right, assume_unique=True))


def overlap_bound(left: np.ndarray, right: np.ndarray, depth: int) -> int:
    """Return the suffix filter's upper bound on the overlap of two sorted sets.

    When both sets are split at the same pivot token, the overlap on each side is at most the shorter part's length.
    """
    if depth == 0 or not len(left) or not len(right):
        return min(len(left), len(right))
    mid = len(left) // 2
    split_index = int(right.searchsorted(left[mid]))
    pivot_match = int(split_index < len(right) and right[split_index] == left[mid])
    bound_before_pivot = overlap_bound(left[:mid], right[:split_index], depth - 1)
    return (
        bound_before_pivot
        + pivot_match
        + overlap_bound(left[mid + 1 :], right[split_index + pivot_match :], depth - 1)
    )
