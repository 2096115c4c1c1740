"""Schema mapping for external tables that use different column names and numeric types."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructType,
)

from reelrate.operators.frames import SchemaError


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    column_mapping: Mapping[str, str],
    non_nullable: Collection[str],
    table_name: str,
) -> DataFrame:
    """Cast to ``schema``, adding the source row as ``stored`` and a rejection ``reason`` for invalid rows.

    ``column_mapping`` maps target to source column names where they differ. A row is invalid if it has
    a null in a ``non_nullable`` column or a value that the cast would change. Missing columns and
    string/numeric type mismatches are reported together in one ``SchemaError``.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    source_names = {
        field.name: column_mapping.get(field.name, field.name) for field in schema
    }
    errors = [
        f"{name} is no column of the standard table"
        for name in column_mapping
        if name not in source_names
    ]
    for field in schema:
        if (name := source_names[field.name]) not in source_types:
            errors.append(f"{name} is missing")
        elif not _is_castable(source_types[name], field.dataType):
            type_names = (
                source_types[name].simpleString(),
                field.dataType.simpleString(),
            )
            errors.append(
                f"{name} is {type_names[0]}, which can't become {type_names[1]}"
            )
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")

    cast_columns, reasons = [], []
    for field in schema:
        column = F.col(f"`{source_names[field.name].replace('`', '``')}`")
        cast_columns.append(column.try_cast(field.dataType).alias(field.name))
        if field.name in non_nullable:
            reasons.append(F.when(column.isNull(), f"null_{field.name}"))
        reasons.append(
            F.when(
                _is_lossy_cast(
                    column, source_types[source_names[field.name]], field.dataType
                ),
                f"inexact_{field.name}",
            )
        )
    return df.select(
        *cast_columns,
        F.struct("*").alias("stored"),
        F.coalesce(*reasons).alias("reason"),
    )


def _is_castable(source_type: DataType, wanted: DataType) -> bool:
    return isinstance(
        source_type,
        (NullType, StringType if isinstance(wanted, StringType) else NumericType),
    )


def _is_lossy_cast(value: Column, source_type: DataType, wanted: DataType) -> Column:
    if source_type == wanted or not isinstance(source_type, NumericType):
        return F.lit(False)
    changed = ~value.try_cast(wanted).try_cast(source_type).eqNullSafe(value)
    # The round trip misses 2^63: it casts to the maximum long, which rounds back to 2^63.
    return (
        changed | (value >= F.expr(f"{2**63}BD"))
        if isinstance(wanted, LongType)
        else changed
    )
