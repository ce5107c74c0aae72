"""Command-line interface, run with ``python -m tripwatch <command>`` or ``spark-submit``."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripwatch.operators.checks import DEFAULT_CHECKS, Ruleset, adapted_checks
from tripwatch.operators.cleaning import clean_trips
from tripwatch.plans.alerts import refresh_run_alerts
from tripwatch.plans.backfill import backfill
from tripwatch.plans.compaction import compact_table
from tripwatch.plans.daily import DEFAULT_DAY, JobReport, run_daily_job
from tripwatch.plans.late import run_merge_job
from tripwatch.plans.monitor import monitor
from tripwatch.plans.stored_rulesets import feed_rulesets
from tripwatch.queries.index import QUERIES, describe_queries
from tripwatch.session import session_builder
from tripwatch.sources.catalog import register_table, register_tables
from tripwatch.sources.feeds import FEEDS, Feed
from tripwatch.sources.files import scan_parquet
from tripwatch.sources.results import DEFAULT_CONTEXT
from tripwatch.sources.rulesets import load_ruleset
from tripwatch.sources.warehouse import DEFAULT_DATABASE, Warehouse
from tripwatch.streaming.ingest import read_unrecognised, run_incremental_job
from tripwatch.streaming.landing import Landing
from tripwatch.streaming.metrics import read_alerts, track_alerts

_MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its report. Exit with status 2 on invalid input."""
    parser = build_parser()
    options = parser.parse_args(argv)
    spark = session_builder(f"tripwatch {options.command}").getOrCreate()
    try:
        report_df = options.action(spark, options)
    except ValueError as error:
        parser.exit(2, f"{parser.prog}: {error}\n")
    if report_df is not None:
        report_df.show(_MAX_DISPLAY_ROWS, truncate=False)


def start_job(spark: SparkSession, argv: Sequence[str]) -> JobReport:
    """Parse ``run`` command arguments and run the daily job in an existing session."""
    return _run_daily_job(spark, build_parser().parse_args(["run", *argv]))


def parse_day(year: str, month: str, day: str) -> date | None:
    """Parse a date from its parts. Return None, meaning all days, if any part is empty."""
    parts = (year, month, day)
    return date(*map(int, parts)) if all(parts) else None


def build_parser() -> ArgumentParser:
    output_parser = ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--root", required=True, help="folder for everything that is written"
    )
    output_parser.add_argument(
        "--database", default=DEFAULT_DATABASE, help="default: %(default)s"
    )
    quality_parser = ArgumentParser(add_help=False)
    ruleset_group = quality_parser.add_mutually_exclusive_group()
    ruleset_group.add_argument(
        "--ruleset", help="JSON document to use instead of the default checks"
    )
    ruleset_group.add_argument(
        "--by-feed",
        choices=("adapted", "stored"),
        help="use the default checks in each feed's own columns, or its document in rulesets/",
    )
    quality_parser.add_argument(
        "--context", default=DEFAULT_CONTEXT, help="label of the results"
    )
    feed_parser = ArgumentParser(add_help=False)
    feed_names = [feed.name for feed in FEEDS]
    feed_parser.add_argument(
        "--feed", nargs="+", choices=feed_names, default=feed_names, help="default: all"
    )
    landing_parser = ArgumentParser(add_help=False)
    landing_parser.add_argument(
        "--landing", required=True, help="folder that receives the files"
    )
    landing_parser.add_argument(
        "--poll", help="keep watching at this interval, such as '5 minutes'"
    )

    parser = ArgumentParser(
        prog="tripwatch", description="Clean, check and monitor trip feeds."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        summary = action.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("register", _register, output_parser)

    run_parser = add_command("run", _run, output_parser, quality_parser)
    run_parser.add_argument(
        "--input", required=True, help="Parquet file or folder of one feed"
    )
    run_parser.add_argument(
        "--table", help="default: the feed's name followed by _tripdata"
    )
    for part in ("year", "month", "day"):
        default = str(getattr(DEFAULT_DAY, part))
        run_parser.add_argument(
            f"--{part}", default=default, help="default: %(default)s; empty: all days"
        )

    backfill_parser = add_command("backfill", _backfill, output_parser, quality_parser)
    backfill_parser.add_argument(
        "--input", required=True, nargs="+", help="one path for each feed"
    )
    backfill_parser.add_argument(
        "--span", nargs=2, type=date.fromisoformat, metavar=("FIRST", "LAST")
    )

    monitor_parser = add_command("monitor", _monitor, output_parser)
    monitor_parser.add_argument(
        "--input", required=True, nargs="+", help="one path for each feed"
    )

    merge_parser = add_command("merge", _merge, output_parser, quality_parser)
    merge_parser.add_argument(
        "--input", required=True, help="late delivery of a metered feed"
    )

    add_command("judge", _detect_anomalies, output_parser, feed_parser)
    add_command("compact", _compact, output_parser, feed_parser)
    add_command("ingest", _ingest, output_parser, quality_parser, landing_parser)
    add_command("alerts", _list_alerts, output_parser, landing_parser)

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    query_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    query_parser.add_argument(
        "--output", help="new folder for the whole result; default: print a preview"
    )
    query_parser.epilog, query_parser.formatter_class = (
        describe_queries(),
        RawDescriptionHelpFormatter,
    )
    return parser


def _register(spark: SparkSession, options: Namespace) -> None:
    """Create the database and the four feed tables."""
    register_tables(spark, _build_warehouse(options))


def _run(spark: SparkSession, options: Namespace) -> DataFrame:
    """Clean, snapshot, check and load one day of a feed, or all of it."""
    return _run_daily_job(spark, options).results


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Load many days at once and publish quality results for each."""
    feed_dfs = [scan_parquet(spark, path) for path in options.input]
    backfill(
        feed_dfs,
        _build_warehouse(options),
        options.span,
        _resolve_ruleset(spark, options),
        options.context,
    )


def _monitor(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load feeds and flag the days whose statistics are unusual."""
    daily_stats_df = monitor(
        [scan_parquet(spark, path) for path in options.input], _build_warehouse(options)
    )
    return daily_stats_df.filter("zscore_anomaly OR change_anomaly").orderBy(
        "run_date", ascending=False
    )


def _merge(spark: SparkSession, options: Namespace) -> DataFrame:
    """Merge missing and corrected trips into a loaded table, and check their days again."""
    late_trips_df = clean_trips(scan_parquet(spark, options.input))
    merged_days_df = run_merge_job(
        late_trips_df,
        _build_warehouse(options),
        _resolve_ruleset(spark, options),
        options.context,
    )
    return merged_days_df.orderBy("pickup_date")


def _detect_anomalies(spark: SparkSession, options: Namespace) -> DataFrame:
    """Flag unusual days from the results that the other commands have published."""
    alerts_df = refresh_run_alerts(
        spark, _build_warehouse(options), _select_feeds(options)
    )
    return alerts_df.orderBy("run_date", ascending=False)


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Merge the small files in the feed tables' day partitions."""
    for feed in _select_feeds(options):
        compact_table(spark, register_table(spark, _build_warehouse(options), feed))


def _ingest(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load and check the files that are new in a landing folder; list any of no known feed."""
    warehouse = _build_warehouse(options)
    checks = _resolve_ruleset(spark, options)
    run_incremental_job(
        spark, _build_landing(options), warehouse, checks, options.context
    )
    return read_unrecognised(spark, warehouse).withColumnRenamed(
        "path", "unrecognised_file"
    )


def _list_alerts(spark: SparkSession, options: Namespace) -> DataFrame:
    """Take in newly published metrics, and list the anomaly alerts that stand."""
    output_path = _build_warehouse(options).path("published_metrics")
    track_alerts(spark, _build_landing(options), output_path)
    return read_alerts(spark, output_path).orderBy("run_date", ascending=False)


def _query(spark: SparkSession, options: Namespace) -> DataFrame | None:
    """Run one of the ready-made queries over a folder of tables."""
    result_df = QUERIES[options.name](spark, options.data)
    if not options.output:
        return result_df
    result_df.write.parquet(options.output)
    return None


def _run_daily_job(spark: SparkSession, options: Namespace) -> JobReport:
    return run_daily_job(
        spark,
        options.input,
        _build_warehouse(options),
        parse_day(options.year, options.month, options.day),
        table_name=options.table,
        checks=_resolve_ruleset(spark, options),
        context=options.context,
    )


def _build_warehouse(options: Namespace) -> Warehouse:
    return Warehouse(options.root, options.database)


def _build_landing(options: Namespace) -> Landing:
    checkpoint_path = _build_warehouse(options).path("checkpoints", options.command)
    return Landing(options.landing, checkpoint_path, poll_interval=options.poll)


def _select_feeds(options: Namespace) -> list[Feed]:
    return [feed for feed in FEEDS if feed.name in options.feed]


def _resolve_ruleset(spark: SparkSession, options: Namespace) -> Ruleset:
    if options.ruleset:
        return load_ruleset(spark, options.ruleset)
    rulesets_by_mode = {
        "adapted": adapted_checks,
        "stored": feed_rulesets(spark, _build_warehouse(options)),
    }
    return rulesets_by_mode.get(options.by_feed, DEFAULT_CHECKS)
