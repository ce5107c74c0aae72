"""Shared operator utilities: row keys and batched Python execution over text columns."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = b" \t\n\v\f\r"
ROW_KEY_TYPE = "struct<doc_id: long, text_hash: long>"

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 20


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def to_utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return (
        F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary").alias(column)
    )


def row_key() -> Column:
    """Build a composite key that distinguishes documents even with null or duplicate IDs."""
    return (
        F.struct(doc_id(), F.xxhash64(to_utf8_bytes()))
        .cast(ROW_KEY_TYPE)
        .alias("row_key")
    )


def stash_columns(docs: DataFrame, *working_cols: Column) -> DataFrame:
    """Append ``working_cols``, renaming the input columns by position to avoid collisions."""
    combined_df = docs.select("*", *working_cols)
    n_inputs = len(docs.columns)
    return combined_df.toDF(
        *(f"input_{index}" for index in range(n_inputs)),
        *combined_df.columns[n_inputs:],
    )


def restore_columns(
    df: DataFrame, docs: DataFrame, added_cols: Sequence[str] = ()
) -> DataFrame:
    """Undo ``stash_columns`` and append ``added_cols``, replacing columns of the same name."""
    retained = (
        (index, name)
        for index, name in enumerate(docs.columns)
        if name.lower() not in added_cols
    )
    return df.select(
        *(F.col(f"input_{index}").alias(name) for index, name in retained), *added_cols
    )


def select_rows_by_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Deterministically select one row of ``docs`` for each ``row_key`` in ``keys_df``."""
    tiebreaker = F.xxhash64(F.struct("*").dropFields("text").cast("string")).alias(
        "rest"
    )
    row_number = F.row_number().over(Window.partitionBy("row_key").orderBy("rest"))
    deduped_df = (
        stash_columns(docs, row_key(), tiebreaker)
        .withColumn("place", row_number)
        .where("place = 1")
    )
    return restore_columns(
        deduped_df.join(keys_df.select("row_key"), "row_key", "left_semi"), docs
    )


def annotate(
    df: DataFrame,
    input_col: Column,
    output_ddl: str,
    make_kernel: Callable[[], Callable[..., tuple]],
) -> DataFrame:
    """Add the columns in ``output_ddl`` by applying a kernel to each value of ``input_col``.

    Each task creates its kernel once and receives Arrow batches containing only ``input_col``.
    """
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(output_ddl)))

    def make_batch_kernel() -> Callable[[pa.Array], Sequence[pa.Array]]:
        kernel = make_kernel()
        return lambda batch: pa.array(
            list(map(kernel, batch.to_pylist())), row_type
        ).flatten()

    return annotate_batches(df, input_col, output_ddl, make_batch_kernel)


def annotate_batches(
    df: DataFrame,
    input_col: Column,
    output_ddl: str,
    make_kernel: Callable[[], Callable[[pa.Array], Sequence[pa.Array]]],
) -> DataFrame:
    """Like ``annotate``, but the kernel maps a whole batch to one array per output column."""
    schema = StructType.fromDDL(output_ddl)

    @F.arrow_udf(schema)
    def run_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for batch in batches:
            yield pa.StructArray.from_arrays(kernel(batch), schema.names)

    # Wrap the UDF in a generator so downstream filters on its output do not re-evaluate it.
    temp_names = {f"{name}_{uuid.uuid4().hex}": name for name in schema.names}
    combined_df = limit_arrow_batch_size(df).select(
        "*", F.inline(F.array(run_kernel(input_col))).alias(*temp_names)
    )
    return combined_df.drop(*schema.names).withColumnsRenamed(temp_names)


def map_partitions(
    df: DataFrame,
    output_ddl: str,
    kernel: Callable[[Iterator[tuple]], Iterable[Sequence]],
) -> DataFrame:
    """Stream each partition's rows through a kernel that yields batches as lists of columns."""
    schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(schema)

    def run_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for values in filter(len, kernel(rows)):
            arrays = list(map(pa.array, values, arrow_schema.types))
            yield pa.record_batch(arrays, schema=arrow_schema)

    return limit_arrow_batch_size(df).mapInArrow(run_kernel, schema)


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit Arrow batches to 1 MiB, unless the session already configures a size."""
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    return df
