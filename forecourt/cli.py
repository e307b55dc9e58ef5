"""Command-line interface with one subcommand per job. Aborted jobs print an error and exit 1."""

import argparse
import dataclasses
import inspect
import logging
import os
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from forecourt.catalog import all_queries
from forecourt.errors import JobAbortedError, raising_stops
from forecourt.plans.clean import clean, clean_with_quarantine
from forecourt.plans.ingest import (
    apply_reissues,
    ingest,
    publish_snapshot,
    resume_ingest,
)
from forecourt.plans.load import (
    clean_and_load,
    deduplicate,
    ingest_and_load,
    load_missing,
    merge_feed,
)
from forecourt.plans.mart import load_mart
from forecourt.plans.sync import sync_archives
from forecourt.schema import FIRST_YEAR, LAST_YEAR, PERIOD_COLUMNS
from forecourt.session import build_session
from forecourt.sources.download import DownloadPolicy, download, open_archives
from forecourt.sources.manifest import as_reissues, template_manifest
from forecourt.storage.jdbc import JdbcServingTable
from forecourt.storage.serving import (
    ParquetServingTable,
    ServingTable,
    LineageServingTable,
)
from forecourt.storage.snapshot import Snapshot, read_snapshot
from forecourt.storage.store import TableStore, publish
from forecourt.streaming import boards, loading, matching
from forecourt.streaming.sources import archive_stream, feed_stream

Arguments = argparse.Namespace

_STREAMS = {
    "archives": (archive_stream, loading.ingest_archives),
    "load": (feed_stream, loading.load_lines),
    "distinct": (feed_stream, loading.drop_resent_lines),
    "weekly-prices": (feed_stream, boards.weekly_prices),
    "latest-prices": (feed_stream, boards.latest_prices),
    "feed-health": (feed_stream, boards.feed_health),
    "price-jumps": (feed_stream, matching.price_jumps),
    "parity-pairs": (feed_stream, matching.parity_pairs),
}

_OPTIONS = {
    "--archives": dict(
        required=True,
        help="a folder of ZIP files, a Parquet table of them, or an address with {year} and {half}",
    ),
    "--template": dict(
        required=True, help="an address like https://host/ca-{year}-0{half}.zip"
    ),
    "--years": dict(
        nargs=2, type=int, default=(FIRST_YEAR, LAST_YEAR), metavar=("FIRST", "LAST")
    ),
    "--snapshot": dict(required=True, help="the folder of the raw snapshot"),
    "--feed": dict(required=True, help="the Parquet file or folder of untyped lines"),
    "--source": dict(required=True, help="the folder in which the input arrives"),
    "--to": dict(required=True, help="the folder of the result"),
    "--save": dict(
        metavar="FOLDER", help="also store the result there, replacing the last one"
    ),
    "--target": dict(
        required=True, help="a JDBC URL, or the folder of a Parquet serving table"
    ),
    "--table": dict(default="fuel_prices", help="the table behind the JDBC URL"),
    "--connections": dict(
        type=int, default=8, help="the most connections to open at a time"
    ),
    "--strict": dict(
        action="store_true", help="stop if any archive fails or is absent"
    ),
    "--missing-only": dict(
        action="store_true", help="insert only the rows the target lacks"
    ),
    "--reissues": dict(action="store_true", help="the archives correct earlier ones"),
    "--every": dict(
        metavar="INTERVAL", help="keep running, with batches this often: '1 minute'"
    ),
    "--files-per-batch": dict(
        type=int, help="the most input files to take into one batch"
    ),
    "--data": dict(
        required=True, help="the folder that holds the tables as <name>.parquet"
    ),
    "folder": dict(
        help="the folder of a snapshot, a Parquet serving table or a stream's result"
    ),
    "job": dict(choices=_STREAMS),
    "name": dict(help="a name that the command 'queries' lists"),
}


def _download(spark: SparkSession, args: Arguments) -> DataFrame:
    """Download both half-year archives for each year and report unpublished or unreachable ones."""
    manifest = template_manifest(spark, args.template, *args.years)
    return download(manifest, args.to, DownloadPolicy(args.connections)).orderBy(
        *PERIOD_COLUMNS
    )


def _ingest(spark: SparkSession, args: Arguments) -> object:
    """Overwrite the raw snapshot with the archives for a range of years."""
    return ingest(
        _open_archives_from_args(spark, args),
        args.snapshot,
        *args.years,
        strict=args.strict,
    )


def _resume(spark: SparkSession, args: Arguments) -> object:
    """Ingest the archives missing from the snapshot in resumable steps."""
    return resume_ingest(
        _open_archives_from_args(spark, args), args.snapshot, *args.years
    )


def _refresh(spark: SparkSession, args: Arguments) -> object:
    """Apply corrected and late-arriving archives to the snapshot."""
    return apply_reissues(
        _open_archives_from_args(spark, args), args.snapshot, *args.years
    )


def _publish(spark: SparkSession, args: Arguments) -> object:
    """Publish the snapshot to a separate path as plain Parquet for external readers."""
    return publish_snapshot(spark, args.snapshot, args.to)


def _clean(spark: SparkSession, args: Arguments) -> object:
    """Validate and clean the snapshot."""
    report = clean(spark, args.snapshot)
    if args.save:
        return dataclasses.replace(
            report, rows=publish(report.rows, args.save, PERIOD_COLUMNS)
        )
    return report


def _load(spark: SparkSession, args: Arguments) -> object:
    """Clean the snapshot and append it to the serving table in one commit."""
    if args.missing_only:
        return load_missing(
            read_snapshot(spark, args.snapshot), _open_serving_table(spark, args)
        )
    return clean_and_load(spark, args.snapshot, _open_serving_table(spark, args))


def _run(spark: SparkSession, args: Arguments) -> object:
    """Run the ingest, clean and load steps in sequence."""
    return ingest_and_load(
        _open_archives_from_args(spark, args),
        args.snapshot,
        _open_serving_table(spark, args),
        *args.years,
    )


def _quarantine(spark: SparkSession, args: Arguments) -> object:
    """Parse feed records into typed columns and quarantine malformed or incomplete ones."""
    return clean_with_quarantine(spark.read.parquet(args.feed), args.to)


def _merge(spark: SparkSession, args: Arguments) -> object:
    """Upsert feed records into the serving table, updating the prices of existing observations."""
    return merge_feed(spark.read.parquet(args.feed), _open_serving_table(spark, args))


def _deduplicate(spark: SparkSession, args: Arguments) -> object:
    """Remove duplicate rows left in the serving table by repeated loads."""
    return deduplicate(_open_serving_table(spark, args))


def _sync(spark: SparkSession, args: Arguments) -> object:
    """Sync a Parquet serving table with new or corrected archives, preserving its ids."""
    archives = (
        as_reissues(_open_archives_from_args(spark, args))
        if args.reissues
        else _open_archives_from_args(spark, args)
    )
    return sync_archives(archives, LineageServingTable(spark, args.to), *args.years)


def _mart(spark: SparkSession, args: Arguments) -> object:
    """Load new serving table rows and their stations, locations and products into a star schema."""
    return load_mart(_open_serving_table(spark, args).read(), args.to)


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Start or resume a streaming job."""
    source, job = _STREAMS[args.job]
    job(
        source(spark, args.source, args.files_per_batch), args.to, args.every
    ).awaitTermination()


def _compact(spark: SparkSession, args: Arguments) -> dict:
    """Compact stored tables into evenly sized files and list the folders no longer in use."""
    store = TableStore(spark, args.folder)
    snapshot = Snapshot(store)
    (snapshot if snapshot.exists() else store).compact()
    return {"unused_folders": store.unused_folders()}


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query over a data folder."""
    queries = all_queries()
    if args.name not in queries:
        raise JobAbortedError(f"There is no query called {args.name!r}")
    with raising_stops():
        result = queries[args.name](spark, args.data)
    return publish(result, args.save) if args.save else result


_COMMANDS: dict[str, tuple[Callable[[SparkSession, Arguments], object], str]] = {
    "download": (_download, "--template --to --years --connections"),
    "ingest": (_ingest, "--archives --snapshot --years --strict"),
    "resume": (_resume, "--archives --snapshot --years"),
    "refresh": (_refresh, "--archives --snapshot --years"),
    "publish": (_publish, "--snapshot --to"),
    "clean": (_clean, "--snapshot --save"),
    "load": (_load, "--snapshot --target --table --connections --missing-only"),
    "run": (_run, "--archives --snapshot --years --target --table --connections"),
    "quarantine": (_quarantine, "--feed --to"),
    "merge": (_merge, "--feed --target --table --connections"),
    "deduplicate": (_deduplicate, "--target --table --connections"),
    "sync": (_sync, "--archives --to --years --reissues"),
    "mart": (_mart, "--target --table --connections --to"),
    "stream": (_stream, "job --source --to --every --files-per-batch"),
    "compact": (_compact, "folder"),
    "query": (_query, "name --data --save"),
}


def _open_archives_from_args(spark: SparkSession, args: Arguments) -> DataFrame:
    return open_archives(spark, args.archives, *args.years)


def _open_serving_table(spark: SparkSession, args: Arguments) -> ServingTable:
    if not args.target.startswith("jdbc:"):
        return ParquetServingTable(spark, args.target)
    # Use the standard PostgreSQL environment variables to keep passwords out of the process list.
    env_vars = {"user": "PGUSER", "password": "PGPASSWORD"}
    credentials = {
        key: os.environ[name] for key, name in env_vars.items() if name in os.environ
    }
    return JdbcServingTable(
        spark, args.target, args.table, credentials, max_connections=args.connections
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="forecourt", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options.split():
            command.add_argument(option, **_OPTIONS[option])
        command.add_argument(
            "--show", type=int, default=20, help="the rows to print of a table"
        )
        command.set_defaults(run=handler)
    commands.add_parser("queries", help="List the named queries.")
    return parser


def _print_report(report: object, n_rows: int, label: str = "result") -> None:
    if isinstance(report, DataFrame):
        print(f"{label}:")
        report.show(n_rows, truncate=60)
    elif isinstance(report, dict) or dataclasses.is_dataclass(report):
        for name, value in (
            report if isinstance(report, dict) else vars(report)
        ).items():
            _print_report(value, n_rows, name)
    elif isinstance(report, list):
        print(f"{label}:", *report, sep="\n  ")
    elif report is not None:
        print(f"{label}: {report}")


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in all_queries().items():
            print(f"{name:32}{inspect.getdoc(query)}")
        return 0
    logging.basicConfig(format="%(message)s")
    logging.getLogger("forecourt").setLevel(logging.INFO)
    try:
        _print_report(args.run(build_session(), args), args.show)
    except (JobAbortedError, FileNotFoundError) as error:
        print(f"forecourt {args.command}: {error}", file=sys.stderr)
        return 1
    return 0
