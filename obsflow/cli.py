"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from obsflow import catalog
from obsflow.analytics import queries as analytics
from obsflow.forecasting import queries as forecasting
from obsflow.functions.timestamps import utc_now
from obsflow.history import queries as history
from obsflow.history.snapshot import (
    StaleSnapshotError,
    read_history,
    snapshot_city_stats,
)
from obsflow.ingestion import queries as ingestion
from obsflow.ingestion.intake import SOURCES, open_sources
from obsflow.operators.versioning import as_of, mend_history
from obsflow.plans import queries as plans
from obsflow.plans.daily_run import load_due, run_due, run_pending
from obsflow.plans.repair import repair
from obsflow.plans.transform import DEFAULT_LOOKBACK_DAYS, transform
from obsflow.plans.upkeep import archive_finished_months, canonicalise_city_names
from obsflow.quality import queries as quality
from obsflow.quality.suite import CHECKS, record_test_report
from obsflow.reports import REPORTS
from obsflow.sandbox import SEED_TABLES
from obsflow.session import local_options, start_session
from obsflow.sources.inputs import Inputs
from obsflow.sources.landing import TEXT_OPTIONS
from obsflow.sources.schemas import SCHEMAS
from obsflow.spatial import queries as spatial
from obsflow.storage.table import ConcurrentWriteError, MissingTableError
from obsflow.storage.warehouse import Warehouse
from obsflow.streaming import queries as streaming
from obsflow.streaming.live import LIVE_JOBS

logger = logging.getLogger(__name__)

EXIT_TESTS_FAILED = 1
EXIT_JOB_FAILED = 3

# These errors have actionable messages, so they are logged without a traceback.
_EXPECTED_ERRORS = (
    AnalysisException,
    ConcurrentWriteError,
    FileExistsError,
    MissingTableError,
    StaleSnapshotError,
)
_IMPORTABLE_TABLES = {"raw": catalog.RAW, "history": catalog.HISTORY}
QUERIES = {
    name: function
    for module in (
        ingestion,
        plans,
        history,
        quality,
        analytics,
        spatial,
        forecasting,
        streaming,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

Command = Callable[[SparkSession, argparse.Namespace], int | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("obsflow").setLevel(logging.INFO)
    spark = start_session(
        options=local_options(options.local) if options.local else None
    )
    try:
        return options.command(spark, options) or 0
    except _EXPECTED_ERRORS as error:
        logger.error("%s", error)
        return EXIT_JOB_FAILED


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest, transform, snapshot and test for a single run or all pending runs."""
    warehouse = Warehouse(spark, options.warehouse)
    inputs = Inputs(spark, options.input)
    sources = open_sources(inputs, options.source or SOURCES)
    if options.at:
        runs = [run_due(warehouse, sources, options.at)]
    else:
        runs = run_pending(warehouse, sources, utc_now())
    for run in runs:
        print(
            f"{run.run_at}: {run.rows_loaded} rows loaded, {run.failed_tests} data tests failed"
        )


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load new source data into the raw and staging tables."""
    warehouse = Warehouse(spark, options.warehouse)
    inputs = Inputs(spark, options.input)
    sources = open_sources(inputs, options.source or SOURCES)
    for source, row_count in load_due(
        warehouse, sources, options.at or utc_now()
    ).items():
        print(f"{source}: {row_count} rows loaded")


def _transform(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refresh staging, the daily table and both marts."""
    transform(
        Warehouse(spark, options.warehouse), options.full_refresh, options.lookback_days
    )


def _snapshot(spark: SparkSession, options: argparse.Namespace) -> None:
    """Snapshot the city statistics into the history table."""
    snapshot_city_stats(Warehouse(spark, options.warehouse), options.at or utc_now())


def _test(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run the data tests on the warehouse tables. Exit with status 1 if any fail."""
    failed = record_test_report(
        Warehouse(spark, options.warehouse), options.at or utc_now()
    )
    for test in failed:
        print(
            f"{test.table_name}.{test.column_name} {test.check_kind}: {test.failures} failures"
        )
    print(
        f"{'FAIL' if failed else 'PASS'}: {len(CHECKS) - len(failed)} of {len(CHECKS)} passed"
    )
    return EXIT_TESTS_FAILED if failed else 0


def _repair(spark: SparkSession, options: argparse.Namespace) -> None:
    """Recompute staging and daily rows affected by late-arriving data, and rebuild the marts."""
    print(f"{repair(Warehouse(spark, options.warehouse))} city days mended")


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact all upserted changes into their tables to speed up reads."""
    for table in Warehouse(spark, options.warehouse).existing(catalog.TABLES):
        table.compact(share=0)


def _archive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Move completed months of readings from raw and staging to the archive."""
    if cutoff := archive_finished_months(Warehouse(spark, options.warehouse)):
        print(f"readings before {cutoff} are archived")


def _merge_cities(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge readings stored under variant spellings of a city into its canonical name."""
    canonicalise_city_names(
        Warehouse(spark, options.warehouse), Inputs(spark, options.input).cities
    )


def _repair_history(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite the history table to remove gaps, overlaps and redundant versions."""
    history_table = Warehouse(spark, options.warehouse).open(catalog.HISTORY)
    history_table.overwrite(mend_history(history_table.read(), catalog.CITY_KEY))


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job on the files that arrive in the input directories."""
    job = LIVE_JOBS[options.job](
        Warehouse(spark, options.warehouse), Inputs(spark, options.input)
    )
    job.start(options.every).awaitTermination()


def _adopt(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create a table from existing Parquet files without copying them."""
    table = Warehouse(spark, options.warehouse).open(_IMPORTABLE_TABLES[options.table])
    table.adopt(options.path, SCHEMAS[SEED_TABLES[table.spec]])


def _status(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the warehouse tables, or the data directories that no current version references."""
    for table in Warehouse(spark, options.warehouse).existing(catalog.TABLES):
        if options.unused:
            for folder in table.unused_folders():
                print(folder)
        else:
            print(
                f"{table.spec.view_name}: version {table.version}, {len(table.periods)} periods"
            )


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run SQL against the warehouse tables, registered as views such as marts_city_stats."""
    for table in Warehouse(spark, options.warehouse).existing(catalog.TABLES):
        table.read().createOrReplaceTempView(table.spec.view_name)
    _write_output(spark.sql(options.statement), options)


def _as_of(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the city statistics as of a point in time."""
    history_df = read_history(Warehouse(spark, options.warehouse))
    _write_output(as_of(history_df, catalog.CITY_KEY, options.at or utc_now()), options)


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named report on the warehouse tables."""
    warehouse = Warehouse(spark, options.warehouse)
    inputs = Inputs(spark, options.input)
    _write_output(REPORTS[options.name](warehouse, inputs), options)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named job or report directly on a directory of input tables, in scratch space."""
    query = QUERIES[options.name]
    query_kwargs = {} if options.past_days is None else {"past_days": options.past_days}
    if not query_kwargs.keys() <= inspect.signature(query).parameters.keys():
        raise SystemExit(f"{options.name} doesn't take --past-days")
    _write_output(query(spark, options.input, **query_kwargs), options)


def _write_output(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.save(options.output, options.format, header=True, **TEXT_OPTIONS)
    else:
        df.show(truncate=False)


def _format_names_help(names: Iterable[str]) -> str:
    lines = (
        f"  {name}\n      {inspect.getdoc(QUERIES[name]).splitlines()[0]}"
        for name in names
    )
    return "\n".join(["names:", *sorted(lines)])


def _utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="obsflow", description="A warehouse of city weather."
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    common_flags = {
        "--warehouse": {"required": True, "help": "root folder of the stored tables"},
        "--input": {
            "default": ".",
            "help": "folder of the input tables; default: the current one",
        },
        "--at": {
            "type": _utc_time,
            "help": "time in ISO form, UTC unless it names a zone",
        },
        "--source": {"action": "append", "choices": SOURCES, "help": "default: all"},
        "--output": {"help": "new folder for the result; without it, show some rows"},
        "--format": {"choices": ("parquet", "csv", "json"), "default": "parquet"},
    }

    def add_command(
        name: str, command: Command, *flags: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for flag in flags:
            subparser.add_argument(flag, **common_flags[flag])
        return subparser

    add_command("run", _run, "--warehouse", "--input", "--at", "--source")
    add_command("ingest", _ingest, "--warehouse", "--input", "--at", "--source")
    transform_parser = add_command("transform", _transform, "--warehouse")
    transform_parser.add_argument(
        "--full-refresh", action="store_true", help="rebuild every table"
    )
    transform_parser.add_argument(
        "--lookback-days", type=int, default=DEFAULT_LOOKBACK_DAYS
    )
    add_command("snapshot", _snapshot, "--warehouse", "--at")
    add_command("test", _test, "--warehouse", "--at")
    add_command("repair", _repair, "--warehouse")
    add_command("repair-history", _repair_history, "--warehouse")
    add_command("compact", _compact, "--warehouse")
    add_command("archive", _archive, "--warehouse")
    add_command("merge-cities", _merge_cities, "--warehouse", "--input")
    stream_parser = add_command("stream", _stream, "--warehouse", "--input")
    stream_parser.add_argument("job", choices=LIVE_JOBS)
    stream_parser.add_argument(
        "--every", help="interval such as '5 minutes'; default: catch up and stop"
    )
    adopt_parser = add_command("adopt", _adopt, "--warehouse")
    adopt_parser.add_argument("table", choices=_IMPORTABLE_TABLES)
    adopt_parser.add_argument("path")
    add_command("status", _status, "--warehouse").add_argument(
        "--unused", action="store_true"
    )
    add_command("sql", _sql, "--warehouse", "--output", "--format").add_argument(
        "statement"
    )
    add_command("as-of", _as_of, "--warehouse", "--at", "--output", "--format")
    report_parser = add_command(
        "report", _report, "--warehouse", "--input", "--output", "--format"
    )
    query_parser = add_command("query", _query, "--input", "--output", "--format")
    query_parser.add_argument(
        "--past-days", type=int, help="how many days back lookback_extract reaches"
    )
    for subparser, names in ((report_parser, REPORTS), (query_parser, QUERIES)):
        subparser.add_argument("name", choices=names, metavar="NAME", help="see below")
        subparser.epilog = _format_names_help(names)
        subparser.formatter_class = argparse.RawDescriptionHelpFormatter
    return parser
