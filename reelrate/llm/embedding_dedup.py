"""Exact near-duplicate detection for embeddings, using tiled comparisons along their principal axes.

Vectors with the same label and dimension are sorted along a Z-order curve over their leading axes, then split
into tiles, which are grouped into blocks. Each task compares two blocks whose bounding boxes are close enough,
so a tile is shuffled and rotated once per candidate block rather than once per tile. The comparison itself is
in :mod:`.vector_tiles`. Individual links are never shuffled: a task emits only link counts and a spanning forest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrate.llm.batches import stream_groups
from reelrate.llm.components import connected_components, with_component
from reelrate.llm.inputs import deduplicate_by_id
from reelrate.llm.vector_tiles import (
    Tile,
    z_order_keys,
    leading,
    principal_axes,
    cosine_to_max_distance,
    link_tiles,
)
from reelrate.operators.lookup import Dimension, attach
from reelrate.storage.scratch import ScratchSpace

# Limits on driver and task memory. Only the most common dimensions are rotated; the rest keep their original axes.
_ROTATED_LENGTHS = 4
_SAMPLED_NUMBERS = 1 << 20
_BLOCK_NUMBERS = 1 << 23
_SALTS = 16

_TILE = (
    "group BIGINT, block BIGINT, low ARRAY<DOUBLE>, high ARRAY<DOUBLE>,"
    "length INT, ids BINARY, copies BINARY, vectors BINARY"
)
_COMPARABLE = """label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""


def group_similar_embeddings(
    vectors: DataFrame,
    threshold: float = 0.93,
    tile_rows: int = 512,
    block_tiles: int = 64,
    sample_rows: int = 10_000,
) -> DataFrame:
    """Cluster near-duplicate rows of ``vec_id, embedding, label`` and return ``vec_id, n_links, component_id, kept``.

    Two rows are linked if they have the same label and their double-precision cosine similarity is at least
    ``threshold``; identical vectors always meet the threshold. ``component_id`` is the smallest id in the
    connected component, and that row is marked ``kept``. A row has no links if its label is null, or if its
    vector is null, empty, all zeros or contains a null or non-finite value. Vectors of different dimensions are
    never linked. Rows with a null ``vec_id`` are dropped, the rest are deduplicated by id, and other columns are
    ignored.

    Each dimension has its own axes and tiles, so a very long vector adds no cost to the others. The axes are fitted
    on at most ``sample_rows`` vectors. The axes, ``tile_rows`` and ``block_tiles`` affect only performance.
    """
    columns = (
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>"),
        "label",
    )
    rows = deduplicate_by_id(vectors.select(*columns), "vec_id")
    with ScratchSpace(vectors.sparkSession) as scratch:
        distinct_vectors = scratch.store(
            rows.filter(_COMPARABLE)
            .groupBy("label", "embedding")
            .agg(F.min("vec_id").alias("representative"), F.count("*").alias("copies"))
        )
        grouped = distinct_vectors.withColumn(
            "group", F.xxhash64("label", F.size("embedding"))
        ).drop("label")
        group_sizes = scratch.store(
            grouped.groupBy("group", F.size("embedding").alias("length"))
            .count()
            .filter("count > 1")
        )
        candidates = attach(
            grouped,
            Dimension(group_sizes.select("group"), "group", never_null=["group"]),
            how="left_semi",
        )
        axes = vectors.sparkSession.sparkContext.broadcast(
            _fit_axes_by_dimension(distinct_vectors, group_sizes, sample_rows)
        )
        tiles = scratch.store(
            _partition_into_tiles(candidates, group_sizes, axes, tile_rows, block_tiles)
        )
        block_links = scratch.store(
            _compare_block_pairs(tiles, axes, threshold, scratch)
        )
        components = connected_components(block_links.select("representative", "root"))
        link_counts = block_links.groupBy("representative").agg(
            F.sum("links").alias("links")
        )
        linked_vectors = scratch.keep(
            with_component(link_counts, "representative", components, "component")
        )
        return _join_results_to_rows(rows, distinct_vectors, linked_vectors, scratch)


def _join_results_to_rows(
    rows: DataFrame,
    distinct_vectors: DataFrame,
    linked_vectors: DataFrame,
    scratch: ScratchSpace,
) -> DataFrame:
    """Join the per-vector results back to all rows. Exact duplicates, however many, need one skew-safe join."""
    join_keys = "label", "embedding"
    result_exprs = (
        "nvl(links, 0) + copies - 1 AS n_links",
        "nvl(component, representative) AS component_id",
    )
    duplicates = (
        distinct_vectors.filter("copies > 1")
        .join(linked_vectors, "representative", "left")
        .selectExpr(*join_keys, *result_exprs)
    )
    return (
        attach(
            rows, Dimension(scratch.keep(duplicates), *join_keys, never_null=join_keys)
        )
        .join(
            linked_vectors.withColumnRenamed("representative", "vec_id"),
            "vec_id",
            "left",
        )
        .selectExpr(
            "vec_id",
            "coalesce(n_links, links, 0) AS n_links",
            "coalesce(component_id, component, vec_id) AS component_id",
        )
        .withColumn("kept", F.expr("vec_id = component_id"))
    )


def _fit_axes_by_dimension(
    vectors: DataFrame, sizes: DataFrame, sample_rows: int
) -> dict[int, np.ndarray]:
    axes = {}
    dim_counts = sizes.groupBy("length").agg(F.sum("count").alias("n"))
    for dim, count in dim_counts.orderBy(F.desc("n"), "length").take(_ROTATED_LENGTHS):
        sample_size = min(sample_rows, _SAMPLED_NUMBERS // dim)
        dim_vectors = vectors.select("embedding").filter(F.size("embedding") == dim)
        if (
            sample := dim_vectors.sample(min(1.0, sample_size / count), seed=0)
            .limit(sample_size)
            .toArrow()
        ):
            axes[dim] = principal_axes(_to_matrix(sample["embedding"].combine_chunks()))
    return axes


def _partition_into_tiles(
    vectors: DataFrame,
    sizes: DataFrame,
    axes: Broadcast,
    tile_rows: int,
    block_tiles: int,
) -> DataFrame:
    @F.arrow_udf("BIGINT")
    def z_order_udf(embeddings: pa.Array) -> pa.Array:
        dims = embeddings.value_lengths().to_numpy()
        sort_keys = np.zeros(len(embeddings), np.int64)
        for dim in np.unique(dims).tolist():
            mask = dims == dim
            sort_keys[mask] = z_order_keys(
                leading(_to_matrix(embeddings.filter(mask)), axes.value.get(dim))
            )
        return pa.array(sort_keys)

    # Size partitions to 80% of a block, since a slightly oversized partition would produce a second, tiny block.
    num_blocks_expr = f"sum(count * greatest(1 / {tile_rows * block_tiles}, length / {_BLOCK_NUMBERS}))"
    sort_columns = "group", "place", "representative"
    return (
        vectors.withColumn("place", z_order_udf("embedding"))
        .repartitionByRange(
            int(1.25 * (sizes.selectExpr(num_blocks_expr).first()[0] or 0)) + 1,
            *sort_columns,
        )
        .sortWithinPartitions(*sort_columns)
        .mapInArrow(
            partial(
                _build_tiles, axes=axes, tile_rows=tile_rows, block_tiles=block_tiles
            ),
            _TILE,
        )
    )


def _compare_block_pairs(
    tiles: DataFrame, axes: Broadcast, threshold: float, scratch: ScratchSpace
) -> DataFrame:
    """Return each linked vector's number of ``links`` and spanning-forest ``root`` within each block pair."""
    block_pairs = scratch.store(_meetings(tiles, cosine_to_max_distance(threshold)))
    parallelism = tiles.sparkSession.sparkContext.defaultParallelism
    return (
        tiles.drop("group", "low", "high")
        .join(block_pairs, "block")
        # Set the partition count explicitly: AQE coalesces by byte size, a poor proxy for the cost of a block pair.
        .repartition(
            parallelism + block_pairs.filter("first != second").count(),
            "first",
            "second",
        )
        .groupBy("first", "second")
        .applyInArrow(
            lambda pair: _link_block_pair(pair, axes, threshold),
            "representative BIGINT, links BIGINT, root BIGINT",
        )
    )


def _meetings(tiles: DataFrame, reach: float) -> DataFrame:
    """Find the block pairs in each group whose bounding boxes are at most ``reach`` apart.

    Uses a salted band join on the first axis. Returns ``first, second, block``, with one row per block of a pair.
    """
    corner_template = "transform(get(collect_list({0}), 0), (_, axis) -> {1}(transform(collect_list({0}), box -> box[axis])))"
    corners = (
        F.expr(corner_template.format(*spec)).alias(spec[0])
        for spec in (("low", "array_min"), ("high", "array_max"))
    )
    boxes = tiles.groupBy("group", "block").agg(*corners)
    first_cell, last_cell = (
        F.floor(F.col(corner)[0] / reach) for corner in ("low", "high")
    )
    left = boxes.withColumn("cell", F.explode(F.sequence(first_cell, last_cell + 1)))
    left = left.withColumn("salt", F.pmod(F.hash("block"), F.lit(_SALTS)))
    right = boxes.withColumn("cell", first_cell).withColumn(
        "salt", F.explode(F.lit(list(range(_SALTS))))
    )
    gaps = "transform(x.low, (_, axis) -> greatest(x.low[axis] - y.high[axis], y.low[axis] - x.high[axis], 0))"
    return (
        left.alias("x")
        .join(right.alias("y"), ["group", "cell", "salt"])
        .filter("x.low[0] < y.low[0] OR (x.low[0] = y.low[0] AND x.block <= y.block)")
        .filter(
            F.expr(f"aggregate({gaps}, 0D, (total, gap) -> total + gap * gap)")
            <= reach**2
        )
        .selectExpr("x.block AS first", "y.block AS second")
        .withColumn("block", F.explode(F.array_distinct(F.array("first", "second"))))
    )


def _to_matrix(embeddings: pa.Array) -> np.ndarray:
    """Convert vectors of the same dimension to a matrix with one row per vector."""
    return embeddings.flatten().to_numpy().reshape(len(embeddings), -1)


def _runs(
    group_batches: Iterator[pa.RecordBatch], tile_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rechunk the batches of one group into one batch per tile."""
    pending = None
    for batch in group_batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        tile_size = min(tile_rows, _BLOCK_NUMBERS // len(batch["embedding"][0]) + 1)
        while len(pending) > tile_size:
            yield pending[:tile_size]
            pending = pending[tile_size:]
    yield pending


def _build_tiles(
    batches: Iterator[pa.RecordBatch], axes: Broadcast, tile_rows: int, block_tiles: int
) -> Iterator[pa.RecordBatch]:
    for group in stream_groups(batches, "group"):
        remaining_tiles = 0
        for rows in _runs(group, tile_rows):
            matrix = _to_matrix(rows["embedding"])
            if not remaining_tiles:
                block_id = rows["representative"][:1]
                remaining_tiles = min(
                    block_tiles, max(_BLOCK_NUMBERS // matrix.size, 1)
                )
            remaining_tiles -= 1
            projected = leading(matrix, axes.value.get(matrix.shape[1]))
            with np.errstate(over="ignore"):
                matrix_f32 = matrix.astype(np.float32)
            yield pa.record_batch(
                {
                    "group": rows["group"][:1],
                    "block": block_id,
                    "low": [projected.min(axis=0)],
                    "high": [projected.max(axis=0)],
                    "length": pa.array([matrix.shape[1]], pa.int32()),
                    "ids": [rows["representative"].to_numpy().tobytes()],
                    "copies": [rows["copies"].to_numpy().tobytes()],
                    "vectors": [
                        (
                            matrix_f32 if np.array_equal(matrix_f32, matrix) else matrix
                        ).tobytes()
                    ],
                }
            )


def _link_block_pair(pair: pa.Table, axes: Broadcast, threshold: float) -> pa.Table:
    tiles_by_block: dict[int, list[Tile]] = {}
    for row in (pair.slice(index, 1).to_pylist()[0] for index in range(len(pair))):
        ids, copies = (np.frombuffer(row[name], np.int64) for name in ("ids", "copies"))
        matrix = np.frombuffer(
            row["vectors"], f"f{len(row['vectors']) // len(ids) // row['length']}"
        )
        tile = Tile(
            ids, copies, matrix.reshape(len(ids), -1), axes.value.get(row["length"])
        )
        tiles_by_block.setdefault(row["block"], []).append(tile)
    ids, link_counts, roots = link_tiles(list(tiles_by_block.values()), threshold)
    return pa.table(
        {"representative": ids, "links": link_counts, "root": roots}
    ).filter(link_counts > 0)
