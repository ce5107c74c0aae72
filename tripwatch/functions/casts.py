"""Lossless casts and schema enforcement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tripwatch.functions.frames import find_field
from tripwatch.functions.literals import quoted, text_literal
from tripwatch.functions.times import parse_timestamp


def can_cast_losslessly(source_field: StructField, target_type: DataType) -> str:
    """Build a predicate that checks a cast causes no overflow, truncation or parse failure."""
    column = quoted(source_field.name)
    cast_expr = f"try_cast({column} AS {target_type.simpleString()})"
    if isinstance(source_field.dataType, NumericType) and isinstance(
        target_type, NumericType
    ):
        return f"(try_cast({cast_expr} AS {source_field.dataType.simpleString()}) <=> {column})"
    if isinstance(source_field.dataType, StringType) and isinstance(
        target_type, TimestampNTZType
    ):
        cast_expr = parse_timestamp(column)
    return f"({column} IS NULL OR {cast_expr} IS NOT NULL)"


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder, rename and cast the columns of ``df`` to match ``schema``.

    Names are matched case-insensitively and missing columns are filled with null. A value that
    cannot be cast losslessly fails the job, regardless of the session's ANSI mode.
    """
    select_exprs = []
    for field in schema:
        source_field = find_field(df.schema, field.name)
        select_exprs.append(
            f"{_strict_cast(source_field, field.dataType)} AS {quoted(field.name)}"
        )
    return df.selectExpr(*select_exprs)


def _strict_cast(source_field: StructField | None, target_type: DataType) -> str:
    type_name = target_type.simpleString()
    if source_field is None:
        return f"CAST(NULL AS {type_name})"
    column = quoted(source_field.name)
    if source_field.dataType == target_type:
        return column
    error_prefix = text_literal(
        f"a value of {source_field.name} does not fit {type_name}: "
    )
    error_expr = f"raise_error(concat({error_prefix}, string({column})))"
    return f"IF({can_cast_losslessly(source_field, target_type)}, try_cast({column} AS {type_name}), {error_expr})"
