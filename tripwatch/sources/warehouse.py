"""Storage paths and catalog names for job outputs."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tripwatch.functions.literals import quoted
from tripwatch.session import scratch_path
from tripwatch.sources.feeds import Feed

DEFAULT_DATABASE = "trips"


@dataclass(frozen=True)
class Warehouse:
    """An output directory, at any URI that Spark can write to, and its catalog database."""

    root: str
    database: str = DEFAULT_DATABASE

    def __post_init__(self) -> None:
        if not self.root:
            raise ValueError("a warehouse needs a root folder")
        _validate_identifier(self.database)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Return an empty warehouse with a unique database, in the shared checkpoint directory."""
        return cls(scratch_path(spark, "warehouse"), f"scratch_{uuid.uuid4().hex}")

    def path(self, *parts: str) -> str:
        return "/".join((self.root.rstrip("/"), *parts))

    def table(self, name: str) -> str:
        """Return the qualified name of a table in this warehouse."""
        _validate_identifier(name)
        return f"{quoted(self.database)}.{quoted(name)}"

    def table_path(self, name: str) -> str:
        _validate_identifier(name)
        return self.path("tables", name.lower())

    def snapshot_path(self, feed: Feed) -> str:
        return self.path("processed_data", feed.name)

    def quarantine_path(self, feed: Feed, delivery: str) -> str:
        validate_label(delivery)
        return self.path("quarantine", feed.name, delivery)

    def ruleset_path(self, name: str) -> str:
        validate_label(name)
        return self.path("rulesets", name)

    @property
    def results_path(self) -> str:
        return self.path("quality_results")


def validate_label(label: str) -> None:
    """Check that a label can be used as a single directory name without escaping."""
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", label, re.ASCII):
        raise ValueError(
            f"use letters, digits, dots, dashes and underscores, not {label!r}"
        )


def _validate_identifier(name: str) -> None:
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(
            f"catalog names take only letters, digits and underscores: {name!r}"
        )
