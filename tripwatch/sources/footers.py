"""Group Parquet files by schema, reading their footers on the executors."""

from __future__ import annotations

import hashlib
import sys
from collections import defaultdict
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def group_by_schema(files: DataFrame) -> list[list[str]]:
    """Group the ``path`` values by file schema, using a single Spark job.

    Paths are collected to the driver, so the caller must limit the number of files. A file that
    Arrow cannot open (e.g. on a Hadoop-only file system) gets its own group for Spark to inspect.
    """
    groups = defaultdict(list)
    for path, schema_hash in files.select(
        "path", F.arrow_udf(_hash_schemas, "string")("path")
    ).collect():
        groups[schema_hash or path].append(path)
    return list(groups.values())


def _hash_schemas(paths: pa.Array) -> pa.Array:
    return pa.array([_hash_schema(path) for path in paths.to_pylist()], pa.string())


def _hash_schema(path: str) -> str | None:
    scheme, _, rest = path.partition(":")
    try:
        fs, file_path = FileSystem.from_uri(
            f"{scheme.replace('s3a', 's3')}:{quote(rest, '/:@')}"
        )
        footer = pq.read_metadata(file_path, filesystem=fs)
    except (OSError, pa.ArrowException):
        return None
    columns = [
        (column.path, column.physical_type, column.logical_type)
        for column in footer.schema
    ]
    signature = [tuple(map(str, column)) for column in columns]
    return hashlib.sha256(repr(signature).encode()).hexdigest()
