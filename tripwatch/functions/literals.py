"""Names and constants, written safely into expressions."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """A column, table or database name, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double_literal(number: float) -> str:
    """A double that keeps every digit; infinities are allowed."""
    return f"double('{float(number)!r}')"


def struct_array_literal(rows: Sequence[Mapping[str, object]], schema: str) -> Column:
    """A column holding ``rows`` as one constant array of structs."""
    return F.from_json(F.lit(json.dumps(rows)), f"ARRAY<STRUCT<{schema}>>")
