"""Gradient-boosted and bagged regression trees, grown level by level from histograms.

The algorithm follows MLlib: numeric features are binned at their quantiles, each pass over the data aggregates
label counts and sums per active node and bin, and each node takes the split that most reduces squared error.
MLlib caches a Java object per row and runs out of memory on large tables. Here the binned rows are stored in
packs (serialized Arrow tables) at one byte per numeric feature, so a task holds only a few packs and its
histograms. Every pass reads every row but aggregates only the smaller child of each split; the sibling's
histogram is obtained by subtracting from the parent's.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import astuple, dataclass, replace
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrate.operators.packs import (
    NARROW_ROWS_CONF,
    PACK_WRITE_OPTIONS,
    coalesce_batches,
    map_packs,
    deserialize_tables,
    serialize_table,
)
from reelrate.session import unless_set
from reelrate.storage.scratch import ScratchSpace

_BINS = 32
_MIN_ROWS_PER_NODE = 50
_QUANTILE_ROWS = 20_000  # Target sample size for computing bin edges
_GAIN_DECIMALS = 12  # Beyond this precision, gains differ only because of floating-point summation order
_PACK_BYTES = 4 << 20
_SMALL_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "32",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


@dataclass(frozen=True)
class EnsembleSettings:
    """Ensemble hyperparameters. Setting ``step`` selects gradient boosting; omitting it selects a random forest.

    In boosting, each tree after the first fits the residuals of the earlier trees, with learning rate ``step``.
    In a random forest, the trees are averaged, each tree weights the rows by its own Poisson bootstrap, and each
    node considers a random third of the features.
    """

    n_trees: int
    depth: int
    seed: int
    step: float | None = None

    def __post_init__(self) -> None:
        if (
            self.n_trees < 1
            or self.depth < 0
            or not (self.step is None or 0 < self.step <= 2)
        ):
            raise ValueError(
                f"there must be a tree, a depth of at least 0, and any step above 0 and up to 2: {self}"
            )


@dataclass
class Node:
    """Tree node. Rows go to node ``left``, or ``left + 1`` if their bin exceeds ``cut``. A leaf points to itself."""

    left: int
    level: int = 0
    value: float = 0.0
    feature: int = 0
    cut: int = _BINS


@dataclass(frozen=True)
class Ensemble:
    """Additive tree ensemble. Numeric features, each with its bin ``edges``, are indexed before the binary flags."""

    edges: list[list[float]]
    n_flags: int
    trees: list[list[Node]]

    def predict(self, numeric_cols: Sequence[str], flags_col: str) -> Column:
        """Return the prediction column. The feature columns must match those passed to :func:`fit_ensemble`."""
        encode = self._encoder()
        build_router = self._descender()
        node_values = [[node.value for node in tree] for tree in self.trees]

        @F.arrow_udf("double")
        def predict_batch(values: pa.Array, flags: pa.Array) -> pa.Array:
            route = build_router(
                encode(
                    values.flatten()
                    .to_numpy()
                    .reshape(len(values), len(numeric_cols))
                    .T
                ),
                flags,
            )
            predictions = np.zeros(len(values))
            for tree_id, tree_values in enumerate(node_values):
                for node_id, rows in route(tree_id, np.arange(len(values))).items():
                    predictions[rows] += tree_values[node_id]
            return pa.array(predictions)

        return predict_batch(F.array(*numeric_cols).cast("array<float>"), flags_col)

    def as_json(self) -> dict[str, Any]:
        """Return a JSON-serializable dict that :meth:`from_json` can load."""
        return {
            "edges": self.edges,
            "n_flags": self.n_flags,
            "trees": [[*map(astuple, tree)] for tree in self.trees],
        }

    @classmethod
    def from_json(cls, data: dict[str, Any]) -> Self:
        """Build an ensemble from the output of :meth:`as_json`."""
        return cls(
            data["edges"],
            data["n_flags"],
            [[Node(*node) for node in tree] for tree in data["trees"]],
        )

    def _encoder(self) -> Callable:
        """Return a function that bins the numeric features.

        This and :meth:`_descender` return closures, which are pickled by value, so that executors do not need to
        import the library.
        """
        edges = [np.array(feature_edges) for feature_edges in self.edges]

        def encode(columns: Sequence[np.ndarray]) -> np.ndarray:
            """Return the bin indices, with shape ``(n_numeric_features, n_rows)``."""
            bins = np.zeros((len(edges), len(columns[0])), np.uint8)
            for feature_bins, feature_edges, column in zip(
                bins, edges, columns, strict=True
            ):
                column = column.astype(float)
                for edge in feature_edges:
                    feature_bins += ~(column <= edge)
            return bins

        return encode

    def _descender(self) -> Callable:
        n_numeric = len(self.edges)
        used_features = sorted(
            {*range(n_numeric), *(node.feature for tree in self.trees for node in tree)}
        )
        # Flags that no node splits on all map to one dummy row of the feature matrix.
        matrix_rows = np.full(n_numeric + self.n_flags, len(used_features))
        matrix_rows[used_features] = np.arange(len(used_features))
        splits = [
            [
                (i, node.left, int(matrix_rows[node.feature]), node.cut)
                for i, node in enumerate(tree)
                if node.left != i
            ]
            for tree in self.trees
        ]

        def build_router(
            bins: np.ndarray, flags: pa.Array
        ) -> Callable[[int, np.ndarray], dict[int, np.ndarray]]:
            """Return a function that groups row indices of this batch by the leaf they reach in a given tree."""
            matrix = np.zeros((len(used_features) + 1, len(flags)), np.uint8)
            matrix[:n_numeric] = bins
            flag_rows = np.repeat(
                np.arange(len(flags)), flags.value_lengths().to_numpy()
            )
            matrix.ravel()[
                (matrix_rows[n_numeric:] * len(flags)).take(flags.flatten().to_numpy())
                + flag_rows
            ] = 1

            def route(tree_id: int, rows: np.ndarray) -> dict[int, np.ndarray]:
                rows_by_node = {0: rows}
                for node_id, left, matrix_row, threshold in splits[tree_id]:
                    node_rows = rows_by_node.pop(node_id)
                    is_right = matrix[matrix_row].take(node_rows) > threshold
                    rows_by_node[left], rows_by_node[left + 1] = node_rows.compress(
                        ~is_right
                    ), node_rows.compress(is_right)
                return rows_by_node

            return route

        return build_router


def fit_ensemble(
    df: DataFrame,
    numeric_cols: Sequence[str],
    flags_col: str,
    n_flags: int,
    settings: EnsembleSettings,
) -> Ensemble:
    """Fit an ensemble that predicts ``label`` from ``numeric_cols``, cast to single precision, and ``flags_col``.

    None of these columns may contain nulls. ``flags_col`` is an array of the distinct indices, each below
    ``n_flags``, of the flags set for a row. The ``draw`` column is a row hash that drives all per-row randomness,
    so the trees do not depend on row order or partitioning.
    """
    spark = df.sparkSession
    float_cols = (F.col(name).cast("float") for name in [*numeric_cols, "label"])
    with ScratchSpace(spark) as scratch:
        with unless_set(spark, PACK_WRITE_OPTIONS | NARROW_ROWS_CONF):
            raw_packs = scratch.store(
                _packed(
                    df.select(
                        *float_cols, flags_col, F.hash("draw", F.lit(settings.seed))
                    )
                )
            )
            model = Ensemble(_bin_edges(raw_packs, len(numeric_cols)), n_flags, [])
            binned_packs = scratch.store(_bin_features(raw_packs, model))
        scratch.release(raw_packs)
        with unless_set(spark, _SMALL_BATCH_CONF):
            if settings.step is None:
                rng = np.random.default_rng(settings.seed % 2**64)
                return _grow_trees(
                    binned_packs,
                    model,
                    settings.n_trees,
                    settings.depth,
                    1 / settings.n_trees,
                    rng,
                )
            for weight in [1.0] + [settings.step] * (settings.n_trees - 1):
                model = _grow_trees(binned_packs, model, 1, settings.depth, weight)
            return model


def _bin_edges(packs: DataFrame, n_numeric: int) -> list[list[float]]:
    """Compute each numeric feature's bin edges as midpoints between adjacent distinct values in a sample.

    Low-cardinality features use every midpoint; the others use only the midpoint following each quantile.
    """
    hashes_df = map_packs(packs, lambda table: table.select(["draw"]), "draw INT")
    stride = (
        hashes_df.agg(F.approx_count_distinct("draw")).first()[0] // _QUANTILE_ROWS or 1
    )
    numeric_cols = _numeric_column_names(n_numeric)

    def sample_rows(table: pa.Table) -> pa.Table:
        return table.select(["draw", *numeric_cols]).filter(
            table["draw"].to_numpy() % stride == 0
        )

    schema = ", ".join(["draw INT", *(f"{name} FLOAT" for name in numeric_cols)])
    sample = map_packs(packs, sample_rows, schema).distinct().toArrow()

    def compute_edges(column: np.ndarray) -> list[float]:
        values = np.unique(column)
        lower = values[:-1]
        if len(values) > _BINS:
            lower = np.intersect1d(
                lower, np.quantile(column, np.arange(1, _BINS) / _BINS, method="lower")
            )
        return ((lower + values[np.searchsorted(values, lower) + 1]) / 2).tolist()

    return [
        compute_edges(sample[name].to_numpy().astype(float)) for name in numeric_cols
    ]


def _numeric_column_names(n_numeric: int) -> list[str]:
    return [f"number_{i}" for i in range(n_numeric)]


def _packed(df: DataFrame) -> DataFrame:
    """Serialize rows into packs. The columns must be the numeric features, label, flags and row hash, in that order."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(batches, _PACK_BYTES):
            yield pa.record_batch({"pack": [serialize_table(table)]})

    renamed_df = df.toDF(
        *_numeric_column_names(len(df.columns) - 3), "label", "flags", "draw"
    )
    return renamed_df.mapInArrow(pack_batches, "pack BINARY")


def _bin_features(packs: DataFrame, model: Ensemble) -> DataFrame:
    """Replace each numeric feature value in the packs with its bin index."""
    encode = model._encoder()
    n_numeric = len(model.edges)

    def bin_table(table: pa.Table) -> pa.Table:
        bins = encode([column.to_numpy() for column in table.columns[:n_numeric]])
        return pa.table(
            {
                "pack": [
                    serialize_table(
                        pa.table(
                            [*bins, *table.columns[n_numeric:]], table.column_names
                        )
                    )
                ]
            }
        )

    return map_packs(packs, bin_table, "pack BINARY")


def _grow_trees(
    packs: DataFrame,
    model: Ensemble,
    n_trees: int,
    depth: int,
    weight: float,
    rng: np.random.Generator | None = None,
) -> Ensemble:
    """Add ``n_trees`` trees fitted to the residuals of ``model``, sharing one pass over the data per level."""
    trees = [[Node(0)] for _ in range(n_trees)]
    updated_model = replace(model, trees=[*model.trees, *trees])
    bootstrap_seeds = (
        None
        if rng is None
        else rng.integers(0, 2**32, n_trees, np.uint32) | np.uint32(1)
    )
    n_numeric = len(model.edges)
    n_features = len(model.edges) + model.n_flags
    split_features = np.concatenate(
        [np.repeat(np.arange(n_numeric), _BINS), np.arange(n_numeric, n_features)]
    )
    # Nodes to aggregate next, keyed by (tree index, node index). Each non-root node is the smaller child of a split
    # and maps to its sibling's key and its parent's histogram.
    pending = {(tree_id, 0): None for tree_id in range(n_trees)}
    for level in range(max(depth, 1)):
        if not pending:
            break
        histograms = dict(
            zip(
                pending,
                _histograms(
                    packs, updated_model, n_trees, list(pending), bootstrap_seeds
                ),
                strict=True,
            )
        )
        for node_key, (sibling_key, parent_hist) in pending.items() if level else ():
            sibling_hist = parent_hist - histograms[node_key]
            histograms[sibling_key] = np.where(sibling_hist[:, :1] > 0, sibling_hist, 0)
        pending = {}
        for (tree_id, node_id), hist in sorted(histograms.items()):
            tree = trees[tree_id]
            node = trees[tree_id][node_id]
            node_stats = hist[:_BINS].sum(axis=0)
            node.value = float(weight * node_stats[1] / max(node_stats[0], 1))
            cumulative_stats = (
                hist[: n_numeric * _BINS]
                .reshape(n_numeric, _BINS, 2)
                .cumsum(axis=1)
                .reshape(-1, 2)
            )
            left_stats = np.concatenate(
                [cumulative_stats, node_stats - hist[n_numeric * _BINS :]]
            )
            gains = _split_gains(left_stats, node_stats - left_stats)
            if n_trees > 1:
                gains *= np.isin(
                    split_features,
                    rng.choice(n_features, -(-n_features // 3), replace=False),
                )
            if level < depth and gains[best_split := int(gains.argmax())] > 0:
                node.left, node.feature = len(tree), int(split_features[best_split])
                node.cut = best_split % _BINS if node.feature < n_numeric else 0
                for n, total in (
                    left_stats[best_split],
                    node_stats - left_stats[best_split],
                ):
                    tree.append(Node(len(tree), level + 1, float(weight * total / n)))
                smaller_side = int(2 * left_stats[best_split, 0] > node_stats[0])
                pending[tree_id, node.left + smaller_side] = (
                    tree_id,
                    node.left + 1 - smaller_side,
                ), hist
    return updated_model


def _split_gains(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute each split's variance reduction from its children's counts and sums, or 0 if a child is too small."""
    n_left = np.maximum(left[:, 0], 1)
    n_right = np.maximum(right[:, 0], 1)
    gains = (
        (left[:, 1] / n_left - right[:, 1] / n_right) ** 2
        * n_left
        * n_right
        / (n_left + n_right) ** 2
    )
    return np.where(
        np.minimum(n_left, n_right) >= _MIN_ROWS_PER_NODE,
        gains.round(_GAIN_DECIMALS),
        0,
    )


def _histograms(
    packs: DataFrame,
    model: Ensemble,
    n_trees: int,
    nodes: Sequence[tuple[int, int]],
    bootstrap_seeds: np.ndarray | None,
) -> np.ndarray:
    """Compute the row count and residual sum per bin or flag for each of ``nodes``.

    ``nodes`` holds ``(tree index, node index)`` pairs ordered by tree. Tree indices are relative to the last
    ``n_trees`` trees of ``model``.
    """
    build_router = model._descender()
    n_numeric = len(model.edges)
    n_bins = _BINS
    n_flags = model.n_flags
    n_cells = n_numeric * _BINS + n_flags
    fitted_node_values = [
        [node.value for node in tree] for tree in model.trees[:-n_trees]
    ]
    nodes_by_tree = {
        tree_id: [node_id for owner_id, node_id in nodes if owner_id == tree_id]
        for tree_id, _ in nodes
    }
    poisson_cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    poisson_lookup = np.searchsorted(
        poisson_cdf, (np.arange(2**16) + 0.5) / 2**16
    ).astype(np.uint8)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tree_hists = {
            tree_id: np.zeros((2, len(node_ids), n_cells))
            for tree_id, node_ids in nodes_by_tree.items()
        }
        for table in deserialize_tables(batches):
            bins = np.array([column.to_numpy() for column in table.columns[:n_numeric]])
            flags, hashes = table["flags"].combine_chunks(), table[
                "draw"
            ].to_numpy().view(np.uint32)
            flag_counts, flag_ids = (
                arr.to_numpy().astype(np.intp)
                for arr in (flags.value_lengths(), flags.flatten())
            )
            route = build_router(bins, flags)
            residuals = table["label"].to_numpy().astype(float)
            end_offsets = flag_counts.cumsum()
            for tree_id, values in enumerate(fitted_node_values):
                for node_id, rows in route(tree_id, np.arange(len(table))).items():
                    residuals[rows] -= values[node_id]
            for tree_id, node_ids in nodes_by_tree.items():
                sample_counts = (
                    np.ones_like(hashes)
                    if bootstrap_seeds is None
                    else poisson_lookup.take(hashes * bootstrap_seeds[tree_id] >> 16)
                )
                rows_by_node = route(
                    len(fitted_node_values) + tree_id, np.flatnonzero(sample_counts > 0)
                )
                rows = np.concatenate([rows_by_node[node_id] for node_id in node_ids])
                node_positions = np.repeat(
                    np.arange(len(node_ids)),
                    [len(rows_by_node[node_id]) for node_id in node_ids],
                )
                weights = sample_counts.take(rows).astype(float)
                lengths = flag_counts.take(rows)
                flag_rows = np.repeat(np.arange(len(rows)), lengths)
                flag_offsets = (end_offsets.take(rows) - lengths.cumsum()).take(
                    flag_rows
                ) + np.arange(len(flag_rows))
                bin_cells = bins.take(rows, axis=1) + node_positions * n_bins
                flag_cells = node_positions.take(flag_rows) * n_flags + flag_ids.take(
                    flag_offsets
                )
                for acc, row_values in zip(
                    tree_hists[tree_id],
                    (weights, weights * residuals.take(rows)),
                    strict=True,
                ):
                    hist_views = np.split(
                        acc, np.arange(1, n_numeric + 1) * n_bins, axis=1
                    )
                    increments = [row_values] * n_numeric + [row_values.take(flag_rows)]
                    for view, cells, increment in zip(
                        hist_views, [*bin_cells, flag_cells], increments, strict=True
                    ):
                        view += np.bincount(cells, increment, view.size).reshape(
                            view.shape
                        )
        counts, totals = np.concatenate(list(tree_hists.values()), axis=1).reshape(
            2, -1
        )
        nonempty_cells = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "cell": nonempty_cells,
                "n": counts[nonempty_cells],
                "total": totals[nonempty_cells],
            }
        )

    partial_sums = packs.mapInArrow(
        aggregate_partition, "cell BIGINT, n DOUBLE, total DOUBLE"
    )
    cells, *sums = (
        column.to_numpy()
        for column in partial_sums.groupBy("cell").sum("n", "total").toArrow().columns
    )
    histograms = np.zeros((len(nodes) * n_cells, 2))
    histograms[cells] = np.transpose(sums)
    return histograms.reshape(-1, n_cells, 2)
