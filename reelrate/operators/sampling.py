"""Stratified draws of an exact size that don't depend on how the rows are ordered or partitioned.

The strata are the right-closed intervals between the distinct extremes and quartiles of a label.
``sampleBy`` gives approximate sizes and follows the partitioning. Here every row gets a seeded hash
as its ticket, and each stratum draws its lowest tickets. The strata are not sorted for that: a count
per first byte of the ticket shows where the quota runs out, and only the rows there are ranked. Several
parts, such as folds, are consecutive runs of the same tickets, so they need no further shuffle of all rows.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import accumulate, groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrate.functions.numbers import sql_double
from reelrate.operators.frames import shuffle_partitions
from reelrate.operators.lookup import Dimension, FactTable
from reelrate.operators.ordering import with_row_numbers
from reelrate.operators.quantiles import quantile, with_positions
from reelrate.storage.scratch import materialize

_COPIES_PER_PIECE = 10_000
_MOST_LISTED_COUNTS = 25_000
_QUARTILES = (0, 0.25, 0.5, 0.75, 1)
# Dictionaries of ids overflow in large tables, and the default codec does little for what is then written plainly.
_COMPACT_WRITE_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary": "false"}


def stratified_sample(
    rows: DataFrame,
    label: str,
    share: Fraction,
    seed: int,
    dimension: Dimension | None = None,
) -> DataFrame:
    """Add ``stratum``, and ``drawn``: true for ceil(n * share) rows of each stratum of the non-null ``label``.

    Every row has the same chance. Exact copies are numbered first, so that each has its own ticket, which
    takes the one shuffle of the rows. That shuffle can also bring them the columns of a ``dimension``,
    which have no bearing on the draw.
    """
    return _part_to_drawn_flag(deal_at_random(rows, label, [share], seed, dimension))


def deal_at_random(
    rows: DataFrame,
    label: str,
    shares: Sequence[Fraction | float],
    seed: int,
    dimension: Dimension | None = None,
) -> DataFrame:
    """Add ``stratum`` and ``part``: the place in ``shares`` of the part that takes a row, or their number for the rest.

    The first j parts of a stratum together have ceil(n * their shares) rows, so no part is a whole row away
    from its share. Parts nest: those j hold just the rows that :func:`draw_at_random` draws with their summed
    share and the same seed. A test set therefore stays what it was when a tuning set is added after it.
    """
    bounds = _cumulative_shares(shares)
    ticket = F.xxhash64(F.lit(seed), *rows.columns, "_copy")
    ticketed = _explode_duplicates(
        FactTable(rows).count_copies("_copies", dimension),
        F.shiftright(ticket, 56).cast("int"),
    )
    return _split_strata_in_order(ticketed, label, bounds, [ticket]).drop("_copy")


def assign_stratified_folds(
    rows: DataFrame, label: str, n_folds: int, seed: int
) -> DataFrame:
    """Add ``stratum`` and a ``fold`` from 0. Within a stratum, the sizes of the folds differ by at most one."""
    if n_folds < 2:
        raise ValueError(f"there must be at least two folds, not {n_folds}")
    return deal_at_random(
        rows, label, [Fraction(1, n_folds)] * (n_folds - 1), seed
    ).withColumnRenamed("part", "fold")


def stratified_sample_by_md5(
    rows: DataFrame,
    label: str,
    share: Fraction,
    seed: int,
    hashed: Sequence[str],
    then: Sequence[Column | str] = (),
    stored_byte: str | None = None,
) -> DataFrame:
    """Like :func:`draw_at_random`, by a rule that any other tool can reproduce and without shuffling ``rows``.

    Rows are drawn in the order of the MD5 of ``seed|value|value|…`` over ``hashed``, and ``then``. The
    digests cost more than all that follows, so the rows are stored with their :func:`md5_byte`, unless
    they come with it in the column ``stored_byte``.
    """
    bounds = _cumulative_shares([share])
    if stored_byte is None:
        ticketed = materialize(rows.withColumn("_byte", md5_byte(seed, hashed)))
    else:
        ticketed = rows.withColumnRenamed(stored_byte, "_byte")
    return _part_to_drawn_flag(
        _split_strata_in_order(ticketed, label, bounds, [_md5(seed, hashed), *then])
    )


def md5_byte(seed: int, hashed: Sequence[str]) -> Column:
    """The first byte of a row's ticket in :func:`draw_by_md5`."""
    return F.conv(F.substring(_md5(seed, hashed), 1, 2), 16, 10).cast("int")


def _md5(seed: int, hashed: Sequence[str]) -> Column:
    return F.md5(
        F.concat_ws(
            "|", F.lit(str(seed)), *(F.col(name).cast("string") for name in hashed)
        )
    )


def _explode_duplicates(groups: DataFrame, byte: Column) -> DataFrame:
    """Store each row as often as ``_copies`` says, with its number ``_copy`` from 1 and its ticket's first ``_byte``.

    A group's first piece is unfolded where the group was counted, and any further ones by other tasks.
    """

    def unfolded(pieces: DataFrame) -> DataFrame:
        numbers = F.expr(
            f"explode(sequence(_first, least(_copies, _first + {_COPIES_PER_PIECE - 1})))"
        )
        return materialize(
            pieces.withColumn("_copy", numbers)
            .withColumn("_byte", byte)
            .drop("_first"),
            _COMPACT_WRITE_OPTIONS,
        )

    ticketed = unfolded(groups.withColumn("_first", F.lit(1)))
    crowded = ticketed.filter(f"_copies > {_COPIES_PER_PIECE} AND _copy = 1").select(
        *groups.columns
    )
    if crowded.count():
        firsts = F.expr(
            f"explode(sequence({_COPIES_PER_PIECE + 1}, _copies, {_COPIES_PER_PIECE}))"
        )
        pieces = crowded.withColumn("_first", firsts)
        dealt = pieces.repartition(
            shuffle_partitions(groups.sparkSession), *pieces.columns
        )
        ticketed = ticketed.unionByName(unfolded(dealt))
    return ticketed.drop("_copies")


def _cumulative_shares(shares: Sequence[Fraction | float]) -> list[Fraction]:
    """The exact share of a stratum at which each part ends."""
    exact = [Fraction(str(share)) for share in shares]
    if min(exact, default=0) <= 0 or sum(exact) > 1:
        raise ValueError(
            f"a share to draw must be above 0 and all together at most 1, not {list(map(str, exact))}"
        )
    return list(accumulate(exact))


def _part_to_drawn_flag(dealt: DataFrame) -> DataFrame:
    """Turn the last column, the part, into ``drawn``."""
    named = dealt.toDF(*dealt.columns[:-1], "drawn")
    return named.withColumn("drawn", F.col("drawn") == 0)


def _split_strata_in_order(
    ticketed: DataFrame,
    label: str,
    bounds: Sequence[Fraction],
    order: Sequence[Column | str],
) -> DataFrame:
    """Cut every stratum at ``bounds`` along ``order``, whose leading byte is in the column ``_byte``."""
    stratum, cells = _build_strata(
        ticketed.groupBy(label, "_byte").agg(F.count("*").alias("n")), label
    )
    ends = [_quota_cutoff_sql(cells, bound) for bound in bounds]
    at_an_end = F.expr(" OR ".join(f"_byte = {byte}" for byte, _ in ends))
    by_byte = " + ".join(f"int(_byte > {byte})" for byte, _ in ends)
    by_rank = " + ".join(
        f"int(_byte = {byte} AND _rank > {needed})" for byte, needed in ends
    )

    marked = ticketed.withColumn("stratum", stratum)
    columns = [*ticketed.drop("_byte").columns, "stratum"]
    settled = marked.filter(~at_an_end).select(*columns, F.expr(f"{by_byte} AS _part"))
    ranked = with_row_numbers(
        marked.filter(at_an_end), order, "_rank", by=["stratum", "_byte"]
    )
    decided = materialize(
        ranked.select(*columns, F.expr(f"{by_byte} + {by_rank} AS _part"))
    )
    return settled.unionByName(decided).toDF(*columns, "part")


def _build_strata(
    counts: DataFrame, label: str
) -> tuple[Column, list[tuple[int, int, int]]]:
    """From ``(label, byte, n)``: a row's stratum, and ``(stratum, byte, n)`` for at most 4 times 256 cells."""
    listed = sorted(counts.take(_MOST_LISTED_COUNTS + 1))
    if len(listed) > _MOST_LISTED_COUNTS:
        counts = with_positions(counts, label)
        stratum = _stratum_column(
            label,
            _inner_cut_points(
                counts.agg(*(quantile(label, share) for share in _QUARTILES)).first()
            ),
        )
        return stratum, sorted(
            counts.withColumn("stratum", stratum)
            .groupBy("stratum", "_byte")
            .sum("n")
            .collect()
        )

    # Star ratings take so few values that their counts need no further job.
    ends = list(accumulate(n for *_, n in listed))

    def quartile(share: float) -> float:
        position = (ends[-1] - 1) * share
        low, high = (
            listed[bisect_right(ends, index)][0]
            for index in (math.floor(position), math.ceil(position))
        )
        return low + (high - low) * (position % 1)

    cuts = _inner_cut_points(map(quartile, _QUARTILES) if listed else ())
    cells = Counter()
    for value, byte, n in listed:
        cells[bisect_left(cuts, value) + 1, byte] += n
    return _stratum_column(label, cuts), sorted((*cell, n) for cell, n in cells.items())


def _inner_cut_points(quartiles: Iterable[float]) -> list[float]:
    return sorted(set(quartiles))[1:-1]


def _stratum_column(label: str, cuts: Sequence[float]) -> Column:
    return F.expr(
        " + ".join(["1", *(f"int(`{label}` > {sql_double(cut)})" for cut in cuts)])
    )


def _quota_cutoff_sql(
    cells: Sequence[tuple[int, int, int]], share: Fraction
) -> tuple[str, str]:
    """SQL for a row's stratum: the last ticket byte to draw from, and how many rows to draw from that one."""
    last_byte = still_needed = "0"
    for stratum, group in groupby(cells, itemgetter(0)):
        _, ticket_bytes, sizes = zip(*group, strict=True)
        before = [0, *accumulate(sizes)]
        quota = math.ceil(before[-1] * share)
        last = bisect_left(before, quota) - 1
        last_byte = f"if(stratum = {stratum}, {ticket_bytes[last]}, {last_byte})"
        still_needed = (
            f"if(stratum = {stratum}, {quota - before[last]}, {still_needed})"
        )
    return last_byte, still_needed
