"""Exact top-k maximum inner product search, without scoring all query-item pairs.

An index partitions the items into cells. Each query is first scored against the top candidates, and its k-th
best score becomes a pruning threshold. It then probes only the cells that the index can't prune, which return
only the matches that meet the threshold. Large cells are sharded and their queries are split into salt buckets
(the ``slab`` column), so that each numpy call gets a block of bounded size.

Queries are ``(query_id, vector)`` and items ``(item_id, vector)``.
"""

import math
from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from reelrate.functions.numbers import sql_double
from reelrate.functions.vectors import length
from reelrate.operators.lookup import Dimension, FactTable, attach
from reelrate.operators.ordering import with_running_totals
from reelrate.operators.packs import as_matrix, coalesce_batches
from reelrate.storage.scratch import materialize

CELL_SIZE = 1024
_SHARD_SIZE = 4096
_SLAB_SIZE = 8192
_MOST_LEADERS = 1 << 18  # limit on the top candidates, which are copied to every task
_BUNDLED_BYTES = (
    16 << 20
)  # bytes of queries that a task buffers and clusters by direction
_BLOCK = 256  # rows per matrix product, to fit in the CPU cache
_SLACK = 1e-9  # tolerance that keeps floating-point error from pruning a cell

_MATCHES = "ARRAY<STRUCT<item_id: BIGINT, score: DOUBLE>>"


class CellSearch:
    """Finds each query's top ``k`` matches within the given cells, skipping the pairs in ``excluded``."""

    def __init__(self, items: DataFrame, k: int, excluded: DataFrame | None) -> None:
        self.k = k
        self.excluded = excluded
        shard_counts = items.groupBy("cell").agg(
            F.expr(f"int(ceil(count(*) / {_SHARD_SIZE})) AS shards")
        )
        self._shards = Dimension.stored(shard_counts, "cell", never_null=["cell"])
        shard_expr = "int(pmod(xxhash64(item_id), shards)) AS shard"
        self._items = attach(items, self._shards).selectExpr(
            "item_id", "vector", "cell", shard_expr
        )

    def best(self, query_cells: DataFrame) -> DataFrame:
        """Map ``(query_id, vector, threshold, cell)`` to ``(query_id, matches)``, omitting queries with no match."""
        explode_shards = "explode(sequence(0, shards - 1)) AS shard"
        joined = attach(query_cells, self._shards, how="inner")
        probes = materialize(
            joined.select("query_id", "vector", "threshold", "cell", "shards")
        )
        matches = _search_shards(
            probes.selectExpr("*", explode_shards).drop("shards"),
            self._items,
            self.excluded,
            self.k,
        )
        top_k = (
            _top_k_per_query(matches, self.k)
            .groupBy("query_id")
            .agg(F.expr("collect_list(struct(item_id, score)) AS found"))
        )
        return top_k.select("query_id", sort_matches("found").alias("matches"))


class CellIndex(Protocol):
    """An index that partitions items into cells."""

    items: DataFrame  # materialized, with a "cell" column

    def first_lists(self, queries: DataFrame, search: CellSearch) -> DataFrame:
        """Return the queries with their initial ``matches`` among the top candidates."""

    def in_reach(self, queries: DataFrame) -> DataFrame:
        """Return ``(query_id, vector, threshold, cell)`` for each cell where another item may meet ``threshold``."""


class UpperBoundTierIndex:
    """Index for items ``(factors..., offset)`` and queries ``(factors..., 1)``, where a few items dominate.

    An item's score is at most its offset plus the product of the two factor norms. Items are ranked by
    this upper bound for a typical query and grouped into tiers that double in size. Each tier stores its
    highest bound at a few query norms, and its largest item norm to extrapolate to any query norm.
    The first tiers resolve most queries, so they are copied to every task instead of shuffling the queries.
    """

    def __init__(
        self, items: DataFrame, queries: DataFrame, cell_size: int = CELL_SIZE
    ) -> None:
        rms_norm = queries.agg(F.sqrt(F.avg(_factor_norm() ** 2))).first()[0] or 0.0
        with_norms = items.withColumns(
            {"offset": F.element_at("vector", -1), "reach": _factor_norm()}
        )
        upper_bound = F.col("offset") + rms_norm * F.col("reach")
        ranked = with_running_totals(
            with_norms, [upper_bound.desc(), "item_id"], {"rank": F.lit(1)}
        )
        tier = F.expr(f"int(log2((rank - 1) DIV {cell_size} + 1)) AS cell")
        self.items = materialize(ranked.select(*with_norms.columns, tier))
        self._lengths = [
            rms_norm * scale for scale in (0, 0.25, 0.5, 0.75, 1, 1.5, 2, 3, 4)
        ]
        bounds_sql = ", ".join(
            f"max(offset + {sql_double(norm)} * reach)" for norm in self._lengths
        )
        # Safe to collect: tier sizes double, so there are fewer than 64 tiers.
        self._tiers = (
            self.items.groupBy("cell")
            .agg(F.max("reach"), F.expr(f"array({bounds_sql})"))
            .collect()
        )
        self._leading_tiers = max(1, int(math.log2(_MOST_LEADERS // cell_size + 1)))

    def first_lists(self, queries: DataFrame, search: CellSearch) -> DataFrame:
        candidates = self.items.where(F.col("cell") < self._leading_tiers)
        scan = _tier_scanner(
            candidates.select("item_id", "vector", "cell").toArrow(),
            self._lengths,
            search.k,
        )
        return _search_leaders(queries, candidates, search.excluded, scan)

    def in_reach(self, queries: DataFrame) -> DataFrame:
        def build_bound_sql(max_norm: float, bounds: list[float]) -> str:
            bound_exprs = (
                f"{sql_double(bound + _SLACK)} + greatest(reach - {sql_double(norm)}, 0) * {sql_double(max_norm)}"
                for norm, bound in zip(self._lengths, bounds, strict=True)
            )
            return f"least({', '.join(bound_exprs)})"

        remaining_tiers = (
            tier for tier in self._tiers if tier["cell"] >= self._leading_tiers
        )
        cells = [
            "int(NULL)",
            *(
                f"if({build_bound_sql(*tier)} >= threshold, {cell}, NULL)"
                for cell, *tier in remaining_tiers
            ),
        ]
        cell = f"explode(array_compact(array({', '.join(cells)}))) AS cell"
        return queries.withColumn("reach", _factor_norm()).selectExpr(
            "query_id", "vector", "threshold", cell
        )


def _factor_norm() -> Column:
    """Return the L2 norm of the vector, excluding its last coordinate."""
    return length(F.expr("slice(vector, 1, size(vector) - 1)"))


def _search_leaders(
    queries: DataFrame,
    candidates: DataFrame,
    excluded: DataFrame | None,
    scan: Callable,
) -> DataFrame:
    """Attach each query's excluded candidates, then apply ``scan`` to add its ``matches``."""
    if excluded is None:
        scan_input = queries.withColumn("skipped", F.lit(None).cast("array<bigint>"))
    else:
        excluded_candidates = excluded.join(
            F.broadcast(candidates.select("item_id")), "item_id", "left_semi"
        )
        exclusions = excluded_candidates.groupBy("query_id").agg(
            F.collect_set("item_id").alias("skipped")
        )
        scan_input = queries.join(exclusions, "query_id", "left")
    schema = f"{queries.schema.toNullable().toDDL()}, matches {_MATCHES}"
    return scan_input.select(*queries.columns, "skipped").mapInArrow(scan, schema)


def _tier_scanner(candidates: pa.Table, query_norms: list[float], k: int) -> Callable:
    """Build a ``mapInArrow`` function that scans the candidates by tier, replacing ``skipped`` with ``matches``."""
    norm_grid, shards = np.array(query_norms), []
    candidates = candidates.sort_by(
        [("cell", "ascending"), ("item_id", "ascending")]
    ).combine_chunks()
    _, starts, sizes = np.unique(
        candidates["cell"].to_numpy(), return_index=True, return_counts=True
    )
    for start, size in zip(starts, sizes, strict=True):
        for shard in candidates.slice(start, size).to_batches(_SHARD_SIZE):
            matrix = shard["vector"].flatten().to_numpy().reshape(len(shard), -1)
            item_norms = np.linalg.norm(matrix[:, :-1], axis=1)
            bounds = (matrix[:, -1] + norm_grid[:, None] * item_norms).max(axis=1)
            shards.append(
                (shard["item_id"].to_numpy(), matrix, bounds, item_norms.max())
            )

    def find_matches(block: pa.RecordBatch) -> pa.Array:
        vectors = block["vector"].flatten().to_numpy().reshape(len(block), -1)
        excess_norms = np.maximum(
            np.linalg.norm(vectors[:, :-1], axis=1)[:, None] - norm_grid, 0
        )
        excluded_ids = block["skipped"].flatten().to_numpy()
        excluded_rows = np.repeat(
            np.arange(len(block)), block["skipped"].value_lengths().fill_null(0)
        )
        best_ids = np.zeros((len(block), k), np.int64)
        best_scores = np.full((len(block), k), -np.inf)
        for item_ids, matrix, bounds, max_norm in shards:
            thresholds = best_scores.min(axis=1, initial=np.inf) - _SLACK
            if not (
                is_active := (bounds + excess_norms * max_norm).min(axis=1)
                >= thresholds
            ).any():
                continue
            scores = vectors[is_active] @ matrix.T
            positions = np.minimum(
                np.searchsorted(item_ids, excluded_ids), len(item_ids) - 1
            )
            exclusion_mask = (item_ids[positions] == excluded_ids) & is_active[
                excluded_rows
            ]
            scores[
                is_active.cumsum()[excluded_rows[exclusion_mask]] - 1,
                positions[exclusion_mask],
            ] = -np.inf
            improved = scores.max(axis=1) >= thresholds[is_active]
            rows = np.flatnonzero(is_active)[improved]
            scores = scores[improved]
            ids, values = [best_ids[rows]], [best_scores[rows]]
            for _ in range(min(k, len(item_ids))):
                best_idx = np.arange(len(rows)), scores.argmax(axis=1)
                # Unlike a matrix product, this gives equal vectors bit-identical scores across shards.
                exact_scores = (vectors[rows] * matrix[best_idx[1]]).sum(axis=1)
                ids.append(item_ids[best_idx[1]])
                values.append(
                    np.where(scores[best_idx] > -np.inf, exact_scores, -np.inf)
                )
                scores[best_idx] = -np.inf
            ids, values = np.column_stack(ids), np.column_stack(values)
            order = np.lexsort((ids, -values))[:, :k]
            best_ids[rows], best_scores[rows] = (
                np.take_along_axis(arr, order, 1) for arr in (ids, values)
            )
        is_match = best_scores > -np.inf
        pairs = pa.StructArray.from_arrays(
            [best_ids[is_match], best_scores[is_match]], ["item_id", "score"]
        )
        return pa.ListArray.from_arrays(
            np.append(0, is_match.sum(axis=1).cumsum()).astype(np.int32), pairs
        )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            matches = [
                find_matches(block) for block in pa.table(batch).to_batches(_BLOCK)
            ]
            yield batch.drop_columns("skipped").append_column(
                "matches", pa.concat_arrays(matches)
            )

    return scan


class SphericalCellIndex:
    """Index for unit vectors, where the best match is the nearest neighbour. Items belong to their nearest centroid.

    There are two levels of centroids. The first has about sqrt(number of cells) centroids and partitions the
    sphere into regions. The second stays in a table and partitions each region into cells. At either level, a
    centroid is pruned if the hyperplane bisecting it and the query's nearest centroid is further from the query
    than its current k-th neighbour.

    This prunes little for a query that is far from all items, such as one on the equator (last coordinate 0)
    when the items are near a pole. The items closest to the equator are therefore kept out of the cells and
    copied to every task as top candidates. A query probes cells only if another item could still enter its top k.
    """

    def __init__(self, items: DataFrame, cell_size: int = CELL_SIZE) -> None:
        items = materialize(items.selectExpr("item_id AS query_id", "vector"))
        # The hash breaks ties between equal norms, and keeps identical vectors on the same side of the cutoff.
        ranked = items.withColumn(
            "rank", _factor_norm() + F.xxhash64("vector") * (_SLACK / 2**64)
        )
        fraction = _MOST_LEADERS / max(items.count(), 1)
        cutoff = (
            ranked.approxQuantile("rank", [1 - fraction], fraction / 8)[0]
            if fraction < 1
            else -math.inf
        )
        self._leaders, items = (
            ranked.where(cond).drop("rank")
            for cond in (ranked.rank > cutoff, ranked.rank <= cutoff)
        )
        n_items, self._longest = items.agg(F.count("*"), F.max(_factor_norm())).first()
        sample = items.orderBy(F.xxhash64("query_id")).take(
            math.isqrt(n_items // cell_size) + 1
        )
        self._regions = np.unique([row["vector"] for row in sample], axis=0)
        # Each region's centroid is also a cell centroid, so every region has at least one cell.
        is_centroid = F.col("query_id").isin([row["query_id"] for row in sample]) | (
            F.hash("query_id") % cell_size == 0
        )
        self._centres = materialize(self._in_regions(items.where(is_centroid)))
        self.items = materialize(
            self._in_cells(items, self._centres).withColumnRenamed(
                "query_id", "item_id"
            )
        )

    def first_lists(self, queries: DataFrame, search: CellSearch) -> DataFrame:
        scan = _bundle_scanner(self._leaders.toArrow(), search.k)
        candidates = self._leaders.withColumnRenamed("query_id", "item_id")
        return _search_leaders(queries, candidates, search.excluded, scan)

    def in_reach(self, queries: DataFrame) -> DataFrame:
        upper_bound = (
            _factor_norm() * F.lit(self._longest).cast("double")
            + F.abs(F.element_at("vector", -1))
            + _SLACK
        )
        active_queries = queries.where(upper_bound >= F.col("threshold")).select(
            "query_id", "vector", "threshold"
        )
        axes = range(self._regions.shape[-1])
        corners = (
            F.array(*(agg_fn(F.col("vector")[axis]) for axis in axes))
            for agg_fn in (F.min, F.max)
        )
        boxes = self.items.groupBy("cell").agg(*corners).toDF("query_id", "low", "high")
        filled_corners = {
            corner: F.coalesce(corner, "vector") for corner in ("low", "high")
        }
        return self._in_cells(
            active_queries,
            self._centres.join(boxes, "query_id", "left").withColumns(filled_corners),
        )

    def _in_regions(self, points: DataFrame) -> DataFrame:
        regions, route = self._regions, _make_router()

        def assign_regions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from route(pa.table(batch), regions, np.arange(len(regions)))

        return points.mapInArrow(
            assign_regions, f"{points.schema.toDDL()}, cell BIGINT"
        ).withColumnRenamed("cell", "region")

    def _in_cells(self, points: DataFrame, cells: DataFrame) -> DataFrame:
        """Assign points to cells. Given a ``threshold``, prune cells by their bounding box, ``low`` to ``high``."""
        route = _make_router()
        columns = points.columns
        tolerance = _SLACK

        def assign_cells(region_points: pa.Table, centroids: pa.Table) -> pa.Table:
            centroids = centroids.sort_by("query_id")
            matrix = (
                centroids["vector"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(len(centroids), -1)
            )
            cell_ids = centroids["query_id"].to_numpy()
            routed = route(region_points.select(columns), matrix, cell_ids)
            if "threshold" not in columns:
                return pa.Table.from_batches(routed)
            low, high = (
                as_matrix(centroids[corner], matrix.shape[1])
                for corner in ("low", "high")
            )

            def prune_probes(probes: pa.RecordBatch) -> pa.RecordBatch:
                vectors = as_matrix(probes["vector"], matrix.shape[1])
                idx = np.searchsorted(cell_ids, probes["cell"])
                upper_bounds = np.maximum(vectors * low[idx], vectors * high[idx]).sum(
                    axis=1
                )
                return probes.filter(
                    upper_bounds + tolerance >= probes["threshold"].to_numpy()
                )

            return pa.Table.from_batches(map(prune_probes, routed))

        region_points = materialize(self._in_regions(points))
        cogrouped = _salted_cogroup(
            region_points, cells, _count_salt_buckets(region_points, "region")
        )
        return cogrouped.applyInArrow(
            assign_cells, f"{points.schema.toDDL()}, cell BIGINT"
        )


def _bundle_scanner(candidates: pa.Table, k: int) -> Callable:
    """Build a ``mapInArrow`` function that replaces each query's ``skipped`` with its ``matches`` among the candidates.

    All vectors must be unit length. Queries are clustered by repeated median splits along their widest axis. The
    candidates nearest to a cluster's centre give each query a score threshold. By the triangle inequality, only
    candidates within a certain angle of the centre can exceed it.
    """
    block_rows = _BLOCK
    shard_size = _SHARD_SIZE
    tolerance = _SLACK
    n_bytes = _BUNDLED_BYTES
    item_ids = candidates["query_id"].to_numpy()
    values = candidates["vector"].combine_chunks().flatten().to_numpy()

    def cluster_queries(vectors: np.ndarray) -> Iterator[np.ndarray]:
        stack = [np.arange(len(vectors))]
        while stack:
            if len(rows := stack.pop()) <= block_rows:
                yield rows
            else:
                split_coords = vectors[rows, np.ptp(vectors[rows], axis=0).argmax()]
                stack += np.split(
                    rows[split_coords.argpartition(len(rows) // 2)], [len(rows) // 2]
                )

    def to_angle(cosine: np.ndarray) -> np.ndarray:
        return np.arccos(np.clip(cosine - tolerance, -1, 1))

    def find_matches(vectors: np.ndarray, exclusions: pa.Array) -> pa.Array:
        matrix = values.reshape(-1, vectors.shape[1])
        centre = vectors[(vectors @ vectors.sum(axis=0)).argmax()]
        excluded_rows = np.repeat(
            np.arange(len(vectors)), exclusions.value_lengths().fill_null(0)
        )
        excluded_ids = exclusions.flatten().to_numpy()
        similarity = matrix @ centre
        angles = to_angle(vectors @ centre)
        rows, ids, scores = np.empty(0, np.intp), np.empty(0, np.int64), np.empty(0)
        thresholds = np.full(len(vectors), -np.inf)
        pending = np.arange(len(matrix))
        size = max(block_rows, k)
        while len(pending):
            chunk, pending = np.split(
                pending[
                    (-similarity[pending]).argpartition(min(size, len(pending) - 1))
                ],
                [size],
            )
            chunk = chunk[item_ids[chunk].argsort()]
            products = vectors @ matrix[chunk].T
            positions = np.minimum(
                np.searchsorted(item_ids[chunk], excluded_ids), len(chunk) - 1
            )
            exclusion_mask = item_ids[chunk[positions]] == excluded_ids
            products[excluded_rows[exclusion_mask], positions[exclusion_mask]] = -np.inf
            if len(chunk) >= k:
                thresholds = np.maximum(
                    thresholds, np.partition(products, -k, axis=1)[:, -k]
                )
            query_idx, item_idx = np.divmod(
                np.flatnonzero(products > thresholds[:, None] - tolerance), len(chunk)
            )
            # Unlike a matrix product, this gives equal vectors bit-identical scores regardless of position.
            exact_scores = (vectors[query_idx] * matrix[chunk[item_idx]]).sum(axis=1)
            rows, ids, scores = map(
                np.concatenate,
                (
                    (rows, query_idx),
                    (ids, item_ids[chunk[item_idx]]),
                    (scores, exact_scores),
                ),
            )
            order = np.lexsort((ids, -scores, rows))
            ranks = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
            kth_idx = order[ranks == k - 1]
            thresholds[rows[kth_idx]] = scores[kth_idx]
            rows, ids, scores = (arr[order[ranks < k]] for arr in (rows, ids, scores))
            pending = pending[
                similarity[pending]
                >= np.cos(min((angles + to_angle(thresholds)).max(), np.pi)) - tolerance
            ]
            size = max(size, min(4 * size, shard_size))
        pairs = pa.StructArray.from_arrays([ids, scores], ["item_id", "score"])
        return pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(vectors) + 1)).astype(np.int32), pairs
        )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(batches, n_bytes):
            (batch,) = table.to_batches()
            vectors = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
            for rows in cluster_queries(vectors):
                cluster = batch.take(rows)
                yield cluster.drop_columns("skipped").append_column(
                    "matches", find_matches(vectors[rows], cluster["skipped"])
                )

    return scan


def _make_router() -> (
    Callable[[pa.Table, np.ndarray, np.ndarray], Iterator[pa.RecordBatch]]
):
    """Build the routing function as a closure, so it is pickled by value and executors need not import the library."""
    block_rows, tolerance = _BLOCK, _SLACK

    def route(
        points: pa.Table, centroids: np.ndarray, cell_ids: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield each point with its nearest centroid's ``cell`` or, given a ``threshold``, with every unpruned cell."""
        for block in points.to_batches(block_rows):
            similarity = (
                block["vector"].flatten().to_numpy().reshape(len(block), -1)
                @ centroids.T
            )
            rows = np.arange(len(block))
            cells = similarity.argmax(axis=1)
            if "threshold" in block.schema.names:
                radius = np.sqrt(
                    np.clip(2 - 2 * block["threshold"].to_numpy(), 0, 4) + tolerance
                )
                distances = np.sqrt(
                    np.maximum(2 - 2 * centroids[cells] @ centroids.T, 0) + tolerance
                )
                rows, cells = np.nonzero(
                    similarity.max(axis=1)[:, None] - similarity
                    <= radius[:, None] * distances
                )
            yield block.take(rows).append_column("cell", pa.array(cell_ids[cells]))

    return route


def top_matches(
    queries: DataFrame, index: CellIndex, k: int, excluded: DataFrame | None = None
) -> DataFrame:
    """Add ``matches`` to each query: the ``(item_id, score)`` of its top ``k`` items, with ties broken by smaller id.

    The ``(query_id, item_id)`` pairs in ``excluded`` are skipped. Any additional query columns are preserved.
    """
    search = CellSearch(index.items, k, excluded)
    initial = materialize(index.first_lists(queries, search))
    threshold = F.coalesce(F.get("matches", k - 1)["score"], F.lit(-math.inf))
    additional = search.best(
        index.in_reach(initial.withColumn("threshold", threshold))
    ).toDF("query_id", "further")
    merged = F.when(F.isnull("further"), F.col("matches")).otherwise(
        sort_matches(F.concat("matches", "further"))
    )
    joined = attach(
        initial, Dimension.stored(additional, "query_id", never_null=["query_id"])
    )
    return joined.select(*queries.columns, F.slice(merged, 1, k).alias("matches"))


def sort_matches(matches: Column | str, offset: Column | float = 0.0) -> Column:
    """Add ``offset`` to each score and sort the matches by descending score, then by id."""
    keys = F.transform(
        matches,
        lambda x: F.struct((-(offset + x.score)).alias("loss"), x.item_id.alias("id")),
    )
    return F.transform(
        F.sort_array(keys),
        lambda key: F.struct(key.id.alias("item_id"), (-key.loss).alias("score")),
    )


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "item_id")
    )
    return matches.select("query_id", rank.alias("place"), "item_id", "score").where(
        F.col("place") <= k
    )


def _search_shards(
    probes: DataFrame, items: DataFrame, excluded: DataFrame | None, k: int
) -> DataFrame:
    """Return the top ``k`` matches that meet the ``threshold`` for each probe (a query-shard pair)."""

    def score_block(queries: pa.Table, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("item_id")
        item_ids = shard["item_id"].to_numpy()
        matrix = (
            shard["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(shard), -1)
            .T
        )
        results = []
        for batch in queries.to_batches(_BLOCK):
            scores = (
                batch["vector"].flatten().to_numpy().reshape(len(batch), -1) @ matrix
            )
            rows = np.arange(len(batch))
            if "skipped" in batch.schema.names:
                excluded_rows = np.repeat(
                    rows, batch["skipped"].value_lengths().fill_null(0)
                )
                scores[
                    excluded_rows, np.searchsorted(item_ids, batch["skipped"].flatten())
                ] = -np.inf
            thresholds = batch["threshold"].to_numpy() - _SLACK
            for _ in range(min(k, len(shard))):
                best_idx = scores.argmax(axis=1)
                score = scores[rows, best_idx]
                matches = pa.table(
                    {
                        "query_id": batch["query_id"],
                        "item_id": item_ids[best_idx],
                        "score": score,
                    }
                )
                results.append(matches.filter(score > thresholds))
                if not len(results[-1]):
                    break
                scores[rows, best_idx] = -np.inf
        return pa.concat_tables(results).combine_chunks()

    shard_keys = ["cell", "shard"]
    bucket_counts = _count_salt_buckets(probes, *shard_keys)
    if excluded is not None and not probes.isEmpty():
        probes = _with_excluded_items(probes, items, excluded, shard_keys)
    cogrouped = _salted_cogroup(probes, items, bucket_counts)
    return cogrouped.applyInArrow(
        score_block, "query_id BIGINT, item_id BIGINT, score DOUBLE"
    )


def _with_excluded_items(
    probes: DataFrame, items: DataFrame, excluded: DataFrame, shard_keys: list[str]
) -> DataFrame:
    """Add each probe's excluded items as ``skipped``. Exclusions for queries with no probes are filtered out first."""
    join_keys = ["query_id", *shard_keys]
    query_ids = Dimension.stored(
        probes.select("query_id").distinct(), "query_id", never_null=["query_id"]
    )
    item_shards = Dimension(
        items.select("item_id", *shard_keys), "item_id", never_null=["item_id"]
    )
    pairs = FactTable(excluded)
    exclusions = pairs.attach(
        item_shards, how="inner", onto=pairs.attach(query_ids, how="left_semi")
    )
    return probes.join(
        exclusions.groupBy(*join_keys).agg(F.collect_set("item_id").alias("skipped")),
        join_keys,
        "left",
    )


def _count_salt_buckets(queries: DataFrame, *place: str) -> Dimension:
    """Count the salt buckets needed for each group of queries, grouping by the ``place`` columns."""
    return Dimension(
        queries.groupBy(*place).agg(
            F.expr(f"int(ceil(count(*) / {_SLAB_SIZE})) AS slabs")
        ),
        *place,
    )


def _salted_cogroup(
    queries: DataFrame, items: DataFrame, bucket_counts: Dimension
) -> PandasCogroupedOps:
    """Cogroup queries and items on a salted key, replicating each key's items across its salt buckets."""
    salted = attach(queries, bucket_counts).withColumn(
        "slab", F.expr("int(pmod(xxhash64(query_id), slabs))")
    )
    replicated = attach(items, bucket_counts, how="inner").withColumn(
        "slab", F.expr("explode(sequence(0, slabs - 1))")
    )
    query_groups, item_groups = (
        df.withColumn("block", F.struct(*bucket_counts.keys, "slab"))
        .drop(*bucket_counts.keys, "slabs", "slab")
        .groupBy("block")
        for df in (salted, replicated)
    )
    return query_groups.cogroup(item_groups)
