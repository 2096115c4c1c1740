"""Synthetic documents and reference implementations shared across tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

from reelrate.operators.frames import small_table


def random_text(
    rng: random.Random, n_words: int, alphabet: str = "aeioubdgklmnprstvéß"
) -> str:
    """Generate ``n_words`` random space-separated words from ``alphabet``."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(n_words)
    )


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame with sequential IDs starting at 0."""
    return small_table(spark, list(enumerate(texts)), "doc_id BIGINT, text STRING")


def read_texts(data_dir: str) -> dict[int, str]:
    """Read the document texts in ``data_dir``, keyed by ``doc_id``."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def index_by_id(df: DataFrame) -> dict[int, Row]:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def smallest_reachable(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in parent}
