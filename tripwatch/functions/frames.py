"""DataFrame and schema helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tripwatch.functions.literals import quoted
from tripwatch.functions.numbers import is_finite


def named_exprs(**expressions: str) -> list[Column]:
    """Build columns from SQL, aliased by keyword: ``agg(*named_exprs(trips="count(*)"))``."""
    return [F.expr(f"{expr} AS {quoted(name)}") for name, expr in expressions.items()]


def derive(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns from SQL expressions, named by keyword."""
    return df.withColumns({name: F.expr(expr) for name, expr in expressions.items()})


def add_up(df: DataFrame, keys: Sequence[str], counts: Sequence[str]) -> DataFrame:
    """Sum ``counts`` by ``keys``, keeping the column names so the result can be re-aggregated."""
    return df.groupBy(*keys).agg(
        *named_exprs(**{name: f"sum({name})" for name in counts})
    )


def union_all(dfs: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right, allow_missing), dfs)


def find_field(schema: StructType, name: str) -> StructField | None:
    """Look up a field by name, ignoring case because column casing varies between feeds."""
    return next((field for field in schema if field.name.lower() == name.lower()), None)


def find_new_fields(schema: StructType, known_schema: StructType) -> list[StructField]:
    """Return the fields of ``schema`` that are missing from ``known_schema``, ignoring case."""
    return [field for field in schema if find_field(known_schema, field.name) is None]


def get_double_columns(df: DataFrame) -> list[str]:
    """Return the names of the double columns, which hold a feed's amounts and measures."""
    return [name for name, data_type in df.dtypes if data_type == "double"]


def select_finite_measures(df: DataFrame) -> DataFrame:
    """Select the double columns, replacing NaN and infinities with null and -0.0 with 0.0."""
    names = map(quoted, get_double_columns(df))
    return df.selectExpr(
        *(f"IF({is_finite(name)}, {name} + 0D, NULL) AS {name}" for name in names)
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's join keys."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(*right_aliases.values())
