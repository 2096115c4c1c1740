"""Compressed columnar storage for aggregations that are too wide or too frequent for Spark's hash tables.

A pack is a small Arrow table serialized to one binary value. User blocks are stored as packs once. In each pass,
a block's lookup tables are also shuffled to it as packs, and its task deserializes one part at a time.
Per-user sums are consumed in the task that computes them, in arrays that are never sorted or spilled.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrate.operators.blocks import UserBlocks
from reelrate.operators.frames import union_all
from reelrate.operators.lookup import Dimension, null_safe_join
from reelrate.session import unless_set

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Keep row groups small, because a scan loads a whole row group of packs into memory.
PACK_WRITE_OPTIONS = {
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}
# With any lower limit, Spark recomputes the batch size after every row that it sends to Python.
NARROW_ROWS_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}

_MAX_BATCH_BYTES = (
    32 << 20
)  # Bytes that a task buffers before splitting them into packs
_ROWS_PER_RUN = 1 << 15  # Sized to fit in the CPU cache
_ROUTING_COLUMNS = ("_block", "_to", "_part", "_shared")
_ROUTED_PACK_SCHEMA = "_block INT, _part INT, pack BINARY"

# Maps (rows, key index of each row, number of distinct keys) to a matrix of sums with one column per key.
type Summarize = Callable[[pa.Table, np.ndarray, int], np.ndarray]


def serialize_table(table: pa.Table) -> bytes:
    """Serialize a table to a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def from_pack(pack: pa.BinaryScalar) -> pa.Table:
    """Deserialize a table written by :func:`serialize_table`."""
    return pa.ipc.open_stream(
        pack.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def deserialize_tables(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Lazily deserialize each table in the ``pack`` column."""
    return (from_pack(pack) for batch in batches for pack in batch["pack"])


def map_packs(
    packs: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to the table in each ``pack`` and return the resulting rows."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in deserialize_tables(batches):
            yield from func(table).to_batches()

    return packs.select("pack").mapInArrow(map_partition, schema)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of roughly ``target_bytes`` each."""
    buffered, size = [], 0
    for batch in filter(len, batches):
        buffered.append(batch)
        if (size := size + batch.nbytes) >= target_bytes:
            yield pa.Table.from_batches(buffered).combine_chunks()
            buffered, size = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered).combine_chunks()


def as_matrix(arrays: pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of arrays of length ``width`` to a matrix with one row per array."""
    return pc.list_flatten(arrays).to_numpy().reshape(len(arrays), width)


def as_arrays(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a column of arrays. This is the inverse of :func:`as_matrix`."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def lookup_indices(
    keys: pa.Array | pa.ChunkedArray, known_keys: pa.ChunkedArray
) -> np.ndarray:
    """Return the index of each key in ``known_keys``, or -1 if it is missing. The comparison is null-safe."""
    return (
        pc.index_in(keys, value_set=known_keys.cast(keys.type).combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )


def factorize_groups(
    rows: pa.Table, by: Sequence[str]
) -> tuple[dict[str, pa.ChunkedArray], np.ndarray]:
    """Return the distinct combinations of the ``by`` columns and the group index of each row."""
    group_ids, first_rows = np.zeros(len(rows), np.int64), None
    for name in by:
        codes = (
            rows[name]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
        )
        _, first_rows, group_ids = np.unique(
            group_ids * len(rows) + codes, return_index=True, return_inverse=True
        )
    return {name: rows[name].take(first_rows) for name in by}, group_ids


class Run(NamedTuple):
    """The ``rows`` of the users in ``ids``, contiguous per user. ``owners`` holds each row's index into ``ids``."""

    ids: pa.Array
    rows: pa.Table
    starts: np.ndarray
    owners: np.ndarray

    def column(self, name: str) -> np.ndarray:
        """Return the named column as a NumPy array."""
        return self.rows[name].to_numpy()

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-row ``values`` by user."""
        return np.add.reduceat(values, self.starts, dtype=float)


def split_by_user(rows: pa.Table) -> Iterator[Run]:
    """Split rows into short runs, keeping all rows with the same ``user_id`` together."""
    rows = rows.combine_chunks()
    users = rows["user_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    codes = users.indices.to_numpy()
    order = np.argsort(codes, kind="stable")
    bounds = np.append(0, np.bincount(codes).cumsum())
    for start, end in pairwise(
        np.unique(
            np.searchsorted(bounds, [*range(0, len(rows), _ROWS_PER_RUN), len(rows)])
        )
    ):
        idx = order[bounds[start] : bounds[end]]
        yield Run(
            users.dictionary[start:end],
            rows.take(idx),
            bounds[start:end] - bounds[start],
            codes[idx] - start,
        )


class SharedSums(NamedTuple):
    """Global ``sums`` for the few users whose rows are split across blocks, with one column per user."""

    ids: pa.ChunkedArray
    sums: np.ndarray

    def complete(self, ids: pa.Array | pa.ChunkedArray, sums: np.ndarray) -> np.ndarray:
        """Overwrite a block's partial ``sums`` in place with the global totals of any shared users in ``ids``."""
        if len(self.ids):
            positions = lookup_indices(ids, self.ids)
            sums[..., positions >= 0] = self.sums.reshape(*sums.shape[:-1], -1)[
                ..., positions[positions >= 0]
            ]
        return sums


class Block:
    """A task's view of one block: named tables split into numbered parts and deserialized on demand.

    ``is_first`` is true for exactly one block, which can emit the results for users shared by all blocks.
    """

    def __init__(
        self, batches: Iterable[pa.RecordBatch], schemas: Mapping[str, pa.Schema]
    ) -> None:
        self._schemas = schemas
        self._packs = defaultdict(list)
        for batch in filter(len, batches):
            self.label = batch["_block"][0].as_py()
            self.is_first = self.label == 0
            for name, part, pack in zip(
                batch["name"].tolist(),
                batch["_part"].tolist(),
                batch["pack"],
                strict=True,
            ):
                self._packs[name, part].append(pack)
        self.parts = sorted(part for name, part in self._packs if name == "rows")

    def table(self, name: str, part: int = 0) -> pa.Table:
        """Deserialize one part of the block's own "rows" table, or of a table routed to the block."""
        return pa.concat_tables(
            [*map(from_pack, self._packs[name, part])]
            or [self._schemas[name].empty_table()]
        )

    def packs(self, name: str, part: int) -> list[pa.BinaryScalar]:
        """Return the packs for one part of a table without deserializing them."""
        return self._packs[name, part]


class KeySums(NamedTuple):
    """A sharded aggregation that computes ``width`` sums across all blocks for each value of a non-null ``key``.

    Keys are hash-partitioned into shards. A block sends each shard one pack of partial sums and receives one with
    the totals for the same keys. No task sees more keys than a part has rows, and no Spark hash table holds any.
    """

    key: str
    width: int
    n_shards: int

    @property
    def name(self) -> str:
        """The name of the table that holds a block's totals, with one part per shard."""
        return f"sums by {self.key}"

    def own_sums(self, summarize: Summarize, block: Block) -> Iterator[pa.Table]:
        """Yield the block's partial sums as one pack per shard."""
        packs_by_shard = defaultdict(list)
        for part in block.parts:
            rows = block.table("rows", part)
            keys, group_ids, shards = self._sharded(rows)
            sums = summarize(rows, group_ids, len(keys))
            for shard, idx in shards:
                columns = {"key": keys.take(idx)} | {
                    str(i): values for i, values in enumerate(sums[:, idx])
                }
                packs_by_shard[shard].append(
                    pa.scalar(serialize_table(pa.table(columns)))
                )
        for shard, packs in packs_by_shard.items():
            pack = _serialize_parquet(self._added(map(from_pack, packs)).sort_by("key"))
            yield pa.table({"_block": [block.label], "_part": [shard], "pack": [pack]})

    def totals(self, shard: pa.Table) -> pa.Table:
        """Replace the partial sums in each of a shard's packs with the totals across all blocks."""
        shard = shard.sort_by("_block")
        partial_sums = list(map(_deserialize_parquet, shard["pack"]))
        totals = self._added(partial_sums)
        positions = lookup_indices(pa.concat_tables(partial_sums)["key"], totals["key"])
        bounds = pairwise(np.cumsum([0, *map(len, partial_sums)]))
        packs = [
            _serialize_parquet(totals.take(positions[start:end]))
            for start, end in bounds
        ]
        return shard.drop_columns("pack").append_column("pack", pa.array(packs))

    def look_up(self, block: Block, rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the totals for some of a block's ``rows``, one column per key, and each row's column index."""
        keys, group_ids, shards = self._sharded(rows)
        sums = np.empty((self.width, len(keys)))
        for shard, idx in shards:
            (totals,) = map(_deserialize_parquet, block.packs(self.name, shard))
            positions = lookup_indices(keys.take(idx), totals["key"])
            sums[:, idx] = [
                column.to_numpy()[positions] for column in totals.columns[1:]
            ]
        return sums, group_ids

    def _sharded(
        self, rows: pa.Table
    ) -> tuple[pa.Array, np.ndarray, list[tuple[int, np.ndarray]]]:
        """Return the distinct keys, the key index of each row, and the key indices of each shard."""
        encoded = rows[self.key].combine_chunks().dictionary_encode()
        shards = pd.util.hash_array(
            encoded.dictionary.to_numpy(zero_copy_only=False)
        ) % np.uint64(self.n_shards)
        order = np.argsort(shards)
        shard_ids, starts = np.unique(shards[order], return_index=True)
        key_indices = (
            order[start:end] for start, end in pairwise([*starts, len(order)])
        )
        return (
            encoded.dictionary,
            encoded.indices.to_numpy(),
            list(zip(shard_ids.tolist(), key_indices, strict=True)),
        )

    def _added(self, tables: Iterable[pa.Table]) -> pa.Table:
        columns = list(map(str, range(self.width)))
        sums = (
            pa.concat_tables(tables)
            .group_by("key", use_threads=False)
            .aggregate([(col, "sum") for col in columns])
        )
        return pa.table(
            {"key": sums["key"]} | {col: sums[f"{col}_sum"] for col in columns}
        ).combine_chunks()


class PackedBlocks:
    """The rows of ``blocks``, or ``rows`` derived from them, stored as packs co-located with their lookup ``tables``.

    Throughout this class, a table is a dimension or a DataFrame routed by ``_block`` or by a list of blocks in ``_to``.
    An integer ``_part`` column splits the rows or a table into parts.
    """

    def __init__(
        self, blocks: UserBlocks, rows: DataFrame | None = None, /, **tables: Dimension
    ) -> None:
        self._blocks = blocks
        self._rows = blocks.rows if rows is None else rows
        routed = self._addressed(tables)
        self._schemas = _schemas({"rows": self._rows, **routed})
        row_packs = _packed(
            "rows", self._rows.withColumn("_shared", blocks.is_shared())
        )
        with unless_set(row_packs.sparkSession, NARROW_ROWS_CONF):
            self._packs = blocks.store(
                self._beside(row_packs, routed),
                PACK_WRITE_OPTIONS | {"compression": "none"},
            )

    def map(
        self,
        func: Callable[[Block], Iterable[pa.Table]],
        schema: str,
        /,
        **tables: Dimension | DataFrame,
    ) -> DataFrame:
        """Apply ``func`` to each block and return the resulting rows."""
        return self._map(self._packs, func, schema, self._addressed(tables))

    def add_up(self, key: str, width: int, summarize: Summarize) -> KeySums:
        """Aggregate each part's ``summarize`` output by ``key`` and store with each block the totals for its keys."""
        sums = KeySums(key, width, self._blocks.n_files)
        partials = self.map(
            partial(sums.own_sums, summarize), _ROUTED_PACK_SCHEMA
        ).repartitionById(sums.n_shards, "_part")
        totals = partials.groupBy("_part").applyInArrow(
            lambda shard: sums.totals(shard), _ROUTED_PACK_SCHEMA
        )
        packs = self._blocks.deliver(totals).withColumns(
            {"_shared": F.lit(False), "name": F.lit(sums.name)}
        )
        self._packs = self._packs.unionByName(
            self._blocks.store(packs, PACK_WRITE_OPTIONS | {"compression": "none"})
        )
        return sums

    def shared_sums(
        self,
        func: Callable[[Block], Iterable[tuple[pa.Array, np.ndarray]]],
        /,
        **tables: Dimension,
    ) -> SharedSums:
        """Aggregate shared users' sums across blocks. ``func`` yields ``(ids, sums)``, with users on the last axis."""
        if not self._blocks.shares_users:
            return SharedSums(pa.chunked_array([], pa.int64()), np.empty(0))

        def compute_partials(block: Block) -> Iterator[pa.Table]:
            for ids, sums in func(block):
                yield pa.table(
                    {"user_id": ids, "sums": as_arrays(sums.reshape(-1, len(ids)).T)}
                )

        def merge_partials(partials: pa.Table) -> pa.Table:
            sums = as_matrix(partials["sums"], len(partials["sums"][0])).sum(
                axis=0, keepdims=True
            )
            return pa.table(
                {"user_id": partials["user_id"][:1], "sums": as_arrays(sums)}
            )

        routed = {name: self._for_shared(table) for name, table in tables.items()}
        schema = f"{self._rows.select('user_id').schema.toNullable().toDDL()}, sums ARRAY<DOUBLE>"
        partials = self._map(
            self._packs.where("_shared OR name != 'rows'"),
            compute_partials,
            schema,
            routed,
        )
        totals = (
            partials.groupBy("user_id").applyInArrow(merge_partials, schema).toArrow()
        )
        return SharedSums(totals["user_id"], np.array(totals["sums"].to_pylist()).T)

    def _for_shared(self, table: Dimension) -> DataFrame:
        """Return the dimension rows that shared users reference, once for each ``_block`` that needs them."""
        (key,) = table.keys

        def extract_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, pack in zip(batch["_block"], batch["pack"], strict=True):
                    keys = from_pack(pack)[key].unique()
                    yield pa.record_batch(
                        {"_block": pa.repeat(block, len(keys)), key: keys}
                    )

        keys_df = self._packs.where("_shared").mapInArrow(
            extract_keys, self._rows.select("_block", key).schema.toNullable()
        )
        return null_safe_join(
            table.rows, keys_df.distinct(), [key], "inner", table.never_null
        )

    def _addressed(
        self, tables: Mapping[str, Dimension | DataFrame]
    ) -> dict[str, DataFrame]:
        return {
            name: self._blocks.routed(tbl) if isinstance(tbl, Dimension) else tbl
            for name, tbl in tables.items()
        }

    def _beside(self, packs: DataFrame, routed: Mapping[str, DataFrame]) -> DataFrame:
        """Union ``packs`` with the routed tables. Both are co-partitioned, so the stored packs need no shuffle."""
        if not routed:
            return packs
        return packs.unionByName(
            self._blocks.deliver(
                union_all(_packed(name, rows) for name, rows in routed.items())
            )
        )

    def _map(
        self,
        packs: DataFrame,
        func: Callable,
        schema: str,
        routed: Mapping[str, DataFrame],
    ) -> DataFrame:
        schemas = self._schemas | _schemas(routed)
        output_schema = to_arrow_schema(StructType.fromDDL(schema))

        def map_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in func(Block(batches, schemas)):
                yield from table.cast(output_schema).to_batches()

        return (
            self._beside(packs, routed)
            .groupBy("_block")
            .applyInArrow(map_block, schema)
        )


def _serialize_parquet(sums: pa.Table) -> bytes:
    """Serialize sums sorted by ``key`` to Parquet, which is far more compact for them than :func:`serialize_table`."""
    encodings = dict.fromkeys(sums.column_names, "BYTE_STREAM_SPLIT")
    encodings["key"] = (
        "DELTA_BINARY_PACKED" if pa.types.is_integer(sums["key"].type) else "PLAIN"
    )
    sink = pa.BufferOutputStream()
    opts = dict.fromkeys(("use_dictionary", "write_statistics", "store_schema"), False)
    pq.write_table(sums, sink, compression="zstd", column_encoding=encodings, **opts)
    return sink.getvalue().to_pybytes()


def _deserialize_parquet(pack: pa.BinaryScalar) -> pa.Table:
    return pq.ParquetFile(pack.as_buffer()).read(use_threads=False)


def _schemas(tables: Mapping[str, DataFrame]) -> dict[str, pa.Schema]:
    return {
        name: to_arrow_schema(rows.drop(*_ROUTING_COLUMNS).schema)
        for name, rows in tables.items()
    }


def _packed(name: str, rows: DataFrame) -> DataFrame:
    """Serialize rows into packs, grouped by their routing columns."""
    columns = rows.drop(*_ROUTING_COLUMNS).columns
    defaults = {
        col: F.lit(value)
        for col, value in (("_part", 0), ("_shared", False))
        if col not in rows.columns
    }

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(batches, _MAX_BATCH_BYTES):
            if "_to" in table.column_names:
                row_idx = pc.list_parent_indices(table["_to"]).to_numpy()
                blocks = pc.list_flatten(table["_to"])
            else:
                row_idx = np.arange(len(table))
                blocks = table["_block"]
            routes = (
                table.select(["_part", "_shared"])
                .take(row_idx)
                .append_column("_block", blocks)
            )
            groups = routes.append_column("row", pa.array(row_idx)).group_by(
                routes.column_names, use_threads=False
            )
            for batch in groups.aggregate([("row", "list")]).to_batches(16):
                packs = [
                    serialize_table(table.select(columns).take(idx.values))
                    for idx in batch["row_list"]
                ]
                yield batch.select(["_block", "_part", "_shared"]).append_column(
                    "pack", pa.array(packs)
                )

    packs = rows.withColumns(defaults).mapInArrow(
        pack_batches, "_block INT, _part INT, _shared BOOLEAN, pack BINARY"
    )
    return packs.withColumn("name", F.lit(name))
