"""Compute any number of similar sums in a single pass while preserving whole-stage code generation.

Spark disables codegen for aggregations with more than 100 fields, and the interpreted fallback is much slower.
A long list of sums is therefore split into lanes. Each row is replicated once per lane before the partial
aggregation, where every field sums a different term in each lane. Terms that differ only in their constants
share generated code, so the code is no larger for a thousand such terms than for seventy.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrate.functions.numbers import sql_double

MAX_SUMS = 70

# A SQL expression represented as a sequence of string fragments and numeric constants.
type Term = tuple[str | int | float, ...]


def as_sql(term: Term) -> str:
    """Render a term as SQL with its constants inlined."""
    return "".join(
        sql_double(part) if isinstance(part, float) else str(part) for part in term
    )


def aggregate_sums(
    df: DataFrame,
    by: Sequence[str],
    output_col: str,
    summands: Sequence[Term],
    divisors: Sequence[Term] | None = None,
    also: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute an array ``output_col`` of each summand's sum and the named SQL aggregates in ``also``, per ``by`` group.

    Each sum is divided by the matching entry in ``divisors``, which may contain aggregates. If ``by`` is empty,
    even an empty ``df`` produces one row; that row has no sums, and its ``also`` values may be null.
    """
    n_lanes = -(-len(summands) // MAX_SUMS)
    width = -(-len(summands) // n_lanes)
    sums = [f"sum({summand})" for summand in _fields(summands, n_lanes, width)]
    if divisors is not None:
        sums = [
            f"{total} / ({divisor})"
            for total, divisor in zip(
                sums, _fields(divisors, n_lanes, width), strict=True
            )
        ]
    extras = dict(also or {})
    aggregates = [
        F.expr(sql).alias(key)
        for key, sql in (extras | {output_col: f"array({', '.join(sums)})"}).items()
    ]
    if n_lanes == 1:
        return df.groupBy(*by).agg(*aggregates)

    per_lane = (
        df.withColumn("_lane", F.explode(F.lit(list(range(n_lanes)))))
        .groupBy(*by, "_lane")
        .agg(*aggregates)
    )
    all_sums = F.concat(
        *(
            F.any_value(F.when(F.col("_lane") == i, F.col(output_col)), True)
            for i in range(n_lanes)
        )
    )
    extra_cols = (F.any_value(key).alias(key) for key in extras)
    return per_lane.groupBy(*by).agg(
        *extra_cols, F.slice(all_sums, 1, len(summands)).alias(output_col)
    )


def _fields(terms: Sequence[Term], n_lanes: int, width: int) -> list[str]:
    """Build the SQL for each aggregation field, padding with copies of the last term to fill the last lane."""
    padded = [*terms, *[terms[-1]] * (n_lanes * width - len(terms))]
    return [_select_term_by_lane(padded[field::width]) for field in range(width)]


def _select_term_by_lane(terms: Sequence[Term]) -> str:
    """Build a SQL expression that evaluates to ``terms[_lane]``."""
    terms_by_template = defaultdict(dict)
    for lane, term in enumerate(terms):
        terms_by_template[
            tuple(part if isinstance(part, str) else type(part) for part in term)
        ][lane] = term
    branches = {}
    for terms_by_lane in terms_by_template.values():
        padded = [
            terms_by_lane.get(lane, terms_by_lane[min(terms_by_lane)])
            for lane in range(len(terms))
        ]
        branches[", ".join(map(str, terms_by_lane))] = "".join(
            map(_select_part_by_lane, zip(*padded, strict=True))
        )
    if len(branches) == 1:
        return branches.popitem()[1]
    return f"CASE {' '.join(f'WHEN _lane IN ({lanes}) THEN {value}' for lanes, value in branches.items())} END"


def _select_part_by_lane(parts: Term) -> str:
    fragments = [as_sql((part,)) for part in parts]
    return (
        fragments[0]
        if len(set(fragments)) == 1
        else f"array({', '.join(fragments)})[_lane]"
    )
