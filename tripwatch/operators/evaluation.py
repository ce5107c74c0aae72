"""Evaluate any number of checks in one scan.

Each check reduces to one integer, stored in ``tally``: a count of rows, compliant rows, distinct
values or columns. All counts come from a single aggregation. Outcomes are decided by exact integer
comparison, so even one invalid row in a trillion fails its rule.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from tripwatch.functions.frames import derive, find_field, named_exprs, union_all
from tripwatch.functions.literals import struct_array_literal, quoted
from tripwatch.operators.checks import (
    COLUMN_COUNT,
    COMPARATORS,
    DISTINCT_COUNT,
    RULE,
    Check,
    Ruleset,
    resolve_checks,
)
from tripwatch.operators.trips import with_feed_and_date
from tripwatch.sources.feeds import detect_dataset

PASSED = "Passed"
FAILED = "Failed"
ERROR = "Error"

_CHECK_SCHEMA = """kind STRING, entry_no INT, name STRING, description STRING, metric STRING,
    column_name STRING, is_share BOOLEAN, comparator STRING, threshold BIGINT, known_tally BIGINT,
    error STRING"""
_MAX_COUNT = 2**63 - 1


def evaluate_ruleset(
    df: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Return one result row per check, for all of ``df`` or for each group of the ``by`` columns.

    The output columns are the grouping keys, ``check_no`` (0-based position in ``checks``),
    ``kind``, ``entry_no`` (1-based position within that kind), ``name``, ``description``,
    ``metric``, ``column_name``, ``value``, ``outcome`` and ``reason``, followed by the underlying
    counts, ``tally`` and ``row_count``.

    A check that cannot run on this schema has the outcome ``Error`` and does not affect the others.
    On empty input, counts are 0 and ratios are null and pass; use a row-count rule to catch outages.
    """
    return _evaluate_outcomes(_compute_metrics(df, df.schema, checks, by), by)


def evaluate_by_day(
    feeds: Iterable[DataFrame],
    checks: Ruleset,
    include_empty_days: bool = False,
    span: tuple[date, date] | None = None,
) -> DataFrame:
    """Evaluate checks per ``dataset`` and pickup date (``run_date``) in one pass.

    Rows without a pickup time are grouped under a null date. With ``include_empty_days`` they are
    excluded, and every date from a feed's first to its last is reported, so outages are visible.
    ``span`` extends that range to include its start and end dates, even for an empty feed.
    """

    def compute_feed_metrics(trips: DataFrame) -> DataFrame:
        feed = detect_dataset(trips)
        feed_checks = resolve_checks(checks, feed)
        daily_df = _compute_metrics(
            with_feed_and_date(trips), trips.schema, feed_checks, ["run_date"]
        )
        if span and include_empty_days:
            zeros_df = _compute_metrics(trips.limit(0), trips.schema, feed_checks, [])
            daily_df = daily_df.unionByName(
                zeros_df.withColumn("run_date", F.explode(F.lit(list(span))))
            )
        return daily_df.withColumn("dataset", F.lit(feed.name))

    metrics_df = union_all(map(compute_feed_metrics, feeds))
    if include_empty_days:
        metrics_df = _add_empty_days(metrics_df)
    return _evaluate_outcomes(metrics_df, ("dataset", "run_date"))


def _compute_metrics(
    df: DataFrame, schema: StructType, checks: Sequence[Check], by: Sequence[str]
) -> DataFrame:
    """Return ``row_count`` and the parallel arrays ``tallies`` and ``checks`` for each group."""
    errors = [_find_error(check, schema) for check in checks]
    runnable_checks = [None if error else check for check, error in zip(checks, errors)]
    definitions = [
        _build_check_definition(check, error, schema)
        for check, error in zip(checks, errors)
    ]
    counts_by_kind = Counter()
    for definition in definitions:
        counts_by_kind[definition["kind"]] += 1
        definition["entry_no"] = counts_by_kind[definition["kind"]]
    counts_df = _aggregate_counts(df, runnable_checks, list(map(quoted, by)))
    return counts_df.withColumn(
        "checks", struct_array_literal(definitions, _CHECK_SCHEMA)
    )


def _aggregate_counts(
    df: DataFrame, checks: Sequence[Check | None], keys: Sequence[str]
) -> DataFrame:
    """Compute all counts in one aggregation, unless multiple columns need distinct counts.

    In that case Spark would duplicate every row once per column, so each column is scanned on its
    own and the scans share one shuffle. ``None`` marks a check that cannot run; its count is 0.
    """

    def aggregate(
        input_df: DataFrame, row_count_sql: str, exprs: Iterable[str]
    ) -> DataFrame:
        agg_exprs = named_exprs(
            row_count=row_count_sql, tallies=f"array({', '.join(exprs)})::ARRAY<BIGINT>"
        )
        return input_df.groupBy(*keys).agg(*agg_exprs)

    count_exprs = [_count_sql(check) if check else "0L" for check in checks]
    columns = [
        check.column if check and check.metric == DISTINCT_COUNT else None
        for check in checks
    ]
    aliases = {
        name: f"_distinct_{i}" for i, name in enumerate(sorted(set(columns) - {None}))
    }
    if len(aliases) < 2:
        return aggregate(df, "count(*)", count_exprs)
    scans = (
        df.selectExpr(*keys, f"{quoted(name)} AS {alias}")
        for name, alias in aliases.items()
    )
    distinct_df = union_all(scans, allow_missing=True).distinct()
    distinct_exprs = (
        f"count({aliases[name]})" if name in aliases else "0L" for name in columns
    )
    row_exprs = (
        "0L" if name in aliases else expr for name, expr in zip(columns, count_exprs)
    )
    partial_counts = [
        aggregate(distinct_df, "0L", distinct_exprs),
        aggregate(df, "count(*)", row_exprs),
    ]
    sum_sql = f"""aggregate(collect_list(tallies), array_repeat(0L, {len(count_exprs)}),
        (total, part) -> zip_with(total, part, (a, b) -> a + b))"""
    return (
        union_all(partial_counts)
        .groupBy(*keys)
        .agg(*named_exprs(row_count="sum(row_count)", tallies=sum_sql))
    )


def _find_error(check: Check, schema: StructType) -> str | None:
    if check.error or check.column is None:
        return check.error
    field = find_field(schema, check.column)
    if field is None:
        return f"there is no column {check.column}"
    if check.bounds and not isinstance(field.dataType, NumericType):
        return f"column {check.column} is not numeric"
    return None


def _count_sql(check: Check) -> str:
    if check.judges_rows:
        return f"count_if({check.row_condition()})"
    if check.metric == DISTINCT_COUNT:
        return f"count(DISTINCT {quoted(check.column)})"
    return "count(*)"


def _build_check_definition(
    check: Check, error: str | None, schema: StructType
) -> dict[str, object]:
    definition = {
        "kind": check.kind,
        "name": check.name,
        "description": check.description,
        "metric": check.metric,
        "column_name": check.column,
        "is_share": check.judges_rows,
        "known_tally": len(schema) if check.metric == COLUMN_COUNT else None,
        "error": error,
    }
    if check.threshold:
        definition["comparator"] = check.threshold.comparator
        # Clamp the limit to fit a long. No count is negative or this large, so the outcome is the same.
        definition["threshold"] = max(-1, min(check.threshold.limit, _MAX_COUNT))
    return definition


def _add_empty_days(metrics_df: DataFrame) -> DataFrame:
    """Keep the row with the highest ``row_count`` per date, and add empty rows for missing dates."""
    date_window = Window.partitionBy("dataset").orderBy("run_date", "row_count")
    return (
        metrics_df.filter("run_date IS NOT NULL")
        .withColumn(
            "days", F.datediff(F.lead("run_date").over(date_window), "run_date")
        )
        .filter("days IS DISTINCT FROM 0")
        .selectExpr("*", "explode(sequence(0, coalesce(days, 1) - 1)) AS later")
        .selectExpr(
            "dataset",
            "date_add(run_date, later) AS run_date",
            "IF(later = 0, row_count, 0) AS row_count",
            "IF(later = 0, tallies, NULL) AS tallies",
            "checks",
        )
    )


def _evaluate_outcomes(metrics_df: DataFrame, by: Sequence[str]) -> DataFrame:
    keys = [quoted(key) for key in by]
    when_clauses = " ".join(
        f"WHEN '{op}' THEN tally {op} threshold" for op in COMPARATORS
    )
    return (
        metrics_df.selectExpr("*", "posexplode(checks) AS (check_no, definition)")
        .selectExpr(
            *keys,
            "check_no",
            "definition.*",
            "coalesce(definition.known_tally, tallies[check_no], 0) AS tally",
            "row_count",
        )
        .transform(
            derive,
            holds=f"IF(is_share, tally = row_count, CASE comparator {when_clauses} END)",
        )
        .selectExpr(
            *keys,
            "check_no",
            "kind",
            "entry_no",
            "name",
            "description",
            "metric",
            "column_name",
            """CASE WHEN error IS NOT NULL THEN NULL
                    WHEN is_share THEN try_divide(tally, row_count)
                    ELSE double(tally) END AS value""",
            f"""CASE WHEN error IS NOT NULL THEN '{ERROR}'
                     WHEN kind = '{RULE}' AND holds THEN '{PASSED}'
                     WHEN kind = '{RULE}' AND NOT holds THEN '{FAILED}' END AS outcome""",
            """CASE WHEN error IS NOT NULL THEN error
                    WHEN NOT holds AND is_share
                        THEN concat(row_count - tally, ' of ', row_count, ' rows do not comply')
                    WHEN NOT holds
                        THEN concat(metric, ' is ', tally, ', not ', comparator, ' ', threshold)
               END AS reason""",
            "tally",
            "row_count",
        )
    )
