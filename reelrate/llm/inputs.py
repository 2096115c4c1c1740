"""Corpus table schemas and the deduplication, holdout and sampling helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from reelrate.operators.frames import small_table
from reelrate.sources.tables import Table

_ID = LongType()
_TEXT = StringType()
_FLAG = IntegerType()
_COLUMNS = {
    "documents": {
        "doc_id": _ID,
        "text": _TEXT,
        "lang": _TEXT,
        "source": _TEXT,
        "n_chars": LongType(),
    },
    "labels": {"doc_id": _ID, "quality": _FLAG, "toxic": _FLAG},
    "pages": {"page_id": _ID, "url": _TEXT, "html": _TEXT},
    "embeddings": {
        "vec_id": _ID,
        "embedding": ArrayType(FloatType()),
        "label": IntegerType(),
    },
    "benchmark": {"item_id": _ID, "text": _TEXT},
}
DOCUMENTS, LABELS, PAGES, EMBEDDINGS, BENCHMARK = (
    Table(name, StructType([StructField(*column) for column in columns.items()]))
    for name, columns in _COLUMNS.items()
)


def deduplicate_by_id(df: DataFrame, id_col: str) -> DataFrame:
    """Drop rows with a null id and deduplicate by id, keeping the row that sorts last when cast to a string.

    Only the id column is shuffled unless there are duplicates.
    """
    non_null_df = df.filter(F.col(id_col).isNotNull())
    if (
        not non_null_df.select(id_col)
        .groupBy(id_col)
        .count()
        .filter("count > 1")
        .count()
    ):
        return non_null_df
    row_struct = F.struct("*")
    return (
        non_null_df.groupBy(id_col)
        .agg(F.max_by(row_struct, row_struct.cast("string")).alias("row"))
        .select("row.*")
    )


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the holdout set, the third whose labels are used only for evaluation."""
    return F.crc32(F.col(id_col).cast("string")) % 3 == 1


def sample_per_class(
    docs: DataFrame, labels: DataFrame, label_col: str, max_per_class: int
) -> DataFrame:
    """Sample up to ``max_per_class`` ids per class by hash and return their ``docs`` rows with a 0/1 ``label_col``.

    Null labels are ignored. An id sampled for both classes is labelled 1.
    """
    labels_df = labels.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", F.col(label_col).cast("int").alias(label_col)
    )
    label_by_id = {
        row.doc_id: label
        for label in (0, 1)
        for row in labels_df.filter(F.col(label_col) == label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .take(max_per_class)
    }
    sample_df = small_table(
        docs.sparkSession, list(label_by_id.items()), f"doc_id BIGINT, {label_col} INT"
    )
    return docs.drop(label_col).join(F.broadcast(sample_df), "doc_id")
