"""Command-line interface. Each command runs one job and prints or saves its result."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillstar.analytics import queries as analytics_queries
from tillstar.audits import queries as audit_queries
from tillstar.audits.files import audit_folder
from tillstar.audits.reports import NullViolationError
from tillstar.filesystem import literal_path
from tillstar.marts import queries as mart_queries
from tillstar.models import queries as model_queries
from tillstar.plans import queries as plan_queries
from tillstar.plans.inspection import register_tables
from tillstar.plans.nightly import run_nightly
from tillstar.plans.report_marts import publish_reports
from tillstar.plans.star_load import load_star
from tillstar.plans.steps import row_counts
from tillstar.plans.transfer import transfer_star
from tillstar.schema import RECORD_DDL, STAR_TABLES, STORE
from tillstar.session import create_session
from tillstar.sources.csv_files import CsvFolder, NoCsvFilesError
from tillstar.sources.database import ConnectionSettings, Database
from tillstar.sources.warehouse import MissingTableError, Target, Warehouse
from tillstar.star import queries as star_queries
from tillstar.star.erasure import ErasedStar, UsedWarehouseError
from tillstar.star.export import MONTH_COLUMNS, MonthlyExport
from tillstar.star.incremental import import_star, load_new_records
from tillstar.star.model import Star, UnfinishedLoadError
from tillstar.streaming.csv_ingest import CsvIngest
from tillstar.streaming.job import StreamJob, watch_records
from tillstar.streaming.loads import DatabaseAppend, ResentFilter, StarLoad
from tillstar.streaming.reports import (
    FeedHealth,
    LiveStoreRevenue,
    LiveTimeReport,
    LiveTopProducts,
)
from tillstar.streaming.spells import CustomerSpells

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

QUERIES = {
    name: function
    for module in (
        star_queries,
        mart_queries,
        plan_queries,
        audit_queries,
        analytics_queries,
        model_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

STREAMS = {
    job.name: job
    for job in (
        CsvIngest,
        DatabaseAppend,
        StarLoad,
        ResentFilter,
        LiveTimeReport,
        LiveTopProducts,
        LiveStoreRevenue,
        FeedHealth,
        CustomerSpells,
    )
}

_DATABASE_PREFIX = "db:"
_ARGUMENTS = {
    "landing": {"help": "folder tree of CSV exports"},
    "records": {"help": "Parquet files of the record feed"},
    "warehouse": {"help": "root folder of a warehouse"},
    "star": {
        "help": "a warehouse, a dataset, or db:PREFIX for the database at $PREFIX_URL"
    },
    "target": {"help": "a warehouse, or db:PREFIX for the database at $PREFIX_URL"},
    "folder": {"help": "where the export is kept"},
    "statement": {"help": "Spark SQL over the stored tables and report views"},
    "query": {
        "help": "one of: %(choices)s",
        "choices": sorted(QUERIES),
        "metavar": "query",
    },
    "dataset": {"help": "a dataset; or a warehouse, if the query reads only the star"},
    "stream": {
        "help": "one of: %(choices)s",
        "choices": list(STREAMS),
        "metavar": "stream",
    },
    "source": {
        "help": "folder to watch: CSV exports for csv_ingest, else Parquet records"
    },
    "--run-id": {"help": "names the run; give the same name again to resume it"},
    "--strict": {"help": "refuse nulls in never-null columns", "action": "store_true"},
    "--month": {
        "help": "write only this month (yyyy-MM) again",
        "type": lambda text: datetime.strptime(text, "%Y-%m"),
    },
    "--database": {
        "help": "db:PREFIX, the database that database_append writes to",
        "default": "",
    },
    "--every": {
        "help": 'keep running, with a batch at this interval (such as "1 minute")'
    },
}


class UsageError(ValueError):
    """Raised when the command-line arguments are invalid."""


def _resolve_target(spark: SparkSession, location: str) -> Target:
    if not location.startswith(_DATABASE_PREFIX):
        return Warehouse(spark, location)
    prefix = location.removeprefix(_DATABASE_PREFIX)
    settings = ConnectionSettings.from_environment(prefix)
    if settings.in_memory:
        raise UsageError(f"Set {prefix}_URL to a database that outlives this command")
    return Database(spark, settings)


def _star(spark: SparkSession, location: str) -> Star:
    if location.startswith(_DATABASE_PREFIX):
        return Star.stored_in(_resolve_target(spark, location))
    return Star.at(spark, location)


def _count_star_rows(star: Star) -> DataFrame:
    return row_counts({name: star.table(name) for name in STAR_TABLES})


def _load_star(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the raw table and the star schema from CSV exports."""
    return load_star(
        CsvFolder(spark, args.landing), _resolve_target(spark, args.target), args.run_id
    )


def _publish_reports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild and overwrite the six reports from a stored star schema."""
    star = _star(spark, args.star)
    target = _resolve_target(spark, args.target)
    return publish_reports(star, target, args.run_id, args.strict)


def _nightly(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the star schema and publish the reports, resuming the run if it was interrupted."""
    warehouse = Warehouse(spark, args.warehouse)
    return run_nightly(CsvFolder(spark, args.landing), warehouse, args.run_id)


def _import_star(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Import an externally built star schema into a warehouse, ready for incremental loads."""
    warehouse = Warehouse(spark, args.warehouse)
    import_star(_star(spark, args.star), warehouse)
    return _count_star_rows(Star.stored_in(warehouse))


def _append(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally load new records into the star schema, preserving existing keys."""
    warehouse = Warehouse(spark, args.warehouse)
    load_new_records(
        warehouse, spark.read.schema(RECORD_DDL).parquet(literal_path(args.records))
    )
    return _count_star_rows(Star.stored_in(warehouse))


def _transfer(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy the seven star schema tables unchanged to a target, such as a database."""
    return _count_star_rows(
        transfer_star(_star(spark, args.star), _resolve_target(spark, args.target))
    )


def _erase(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy a star schema to a new warehouse, erasing long-inactive customers' personal data."""
    erasure = ErasedStar(_star(spark, args.star), Warehouse(spark, args.warehouse))
    erasure.run()
    return erasure.report().groupBy("erased").count()


def _export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export denormalized sales, partitioned by month."""
    star = _star(spark, args.star)
    export = MonthlyExport(spark, args.folder)
    if args.month:
        export.rewrite_month(star, args.month.year, args.month.month)
    else:
        export.write_all(star)
    return export.totals().orderBy(*MONTH_COLUMNS)


def _audit_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Check CSV exports for schema drift, ragged records, and empty or duplicate files."""
    return audit_folder(CsvFolder(spark, args.landing)).orderBy("file_path")


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a SQL statement against the warehouse tables. Use SHOW TABLES to list them."""
    register_tables(Warehouse(spark, args.warehouse))
    return spark.sql(args.statement)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a predefined report, audit, analysis or model."""
    return QUERIES[args.query](spark, args.dataset)


def _create_record_stream(warehouse: Warehouse, args: argparse.Namespace) -> StreamJob:
    if args.stream == LiveStoreRevenue.name:
        return LiveStoreRevenue(warehouse, Star.stored_in(warehouse).dimension(STORE))
    if args.stream == DatabaseAppend.name:
        if not args.database.startswith(_DATABASE_PREFIX):
            raise UsageError(f"{args.stream} needs --database {_DATABASE_PREFIX}PREFIX")
        return DatabaseAppend(
            warehouse, _resolve_target(warehouse.spark, args.database)
        )
    return STREAMS[args.stream](warehouse)


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job that updates a table from new files in a folder."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.stream == CsvIngest.name:
        job, source = CsvIngest(warehouse), args.source
    else:
        job = _create_record_stream(warehouse, args)
        source = watch_records(spark, args.source)
    if not args.every:
        return job.catch_up(source)
    job.start(source, args.every).awaitTermination()
    return job.read()


_COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {
    "load-star": (_load_star, ("landing", "target", "--run-id")),
    "publish-reports": (_publish_reports, ("star", "target", "--run-id", "--strict")),
    "nightly": (_nightly, ("landing", "warehouse", "--run-id")),
    "import-star": (_import_star, ("star", "warehouse")),
    "append": (_append, ("records", "warehouse")),
    "transfer": (_transfer, ("star", "target")),
    "erase": (_erase, ("star", "warehouse")),
    "export": (_export, ("star", "folder", "--month")),
    "audit-files": (_audit_files, ("landing",)),
    "sql": (_sql, ("warehouse", "statement")),
    "query": (_query, ("query", "dataset")),
    "stream": (_stream, ("stream", "source", "warehouse", "--every", "--database")),
}


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="tillstar", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="command")
    for name, (command, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        subparser.add_argument(
            "--show", type=int, default=50, help="rows of the result to print"
        )
        subparser.add_argument(
            "--save", help="write the whole result to this new Parquet folder"
        )
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a parsed command and return the exit status."""
    try:
        result = args.command(spark, args)
    except (
        MissingTableError,
        NoCsvFilesError,
        NullViolationError,
        UnfinishedLoadError,
        UsageError,
        UsedWarehouseError,
    ) as error:
        log.error("%s", error)
        return 1
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=60)
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillstar").setLevel(logging.INFO)
    with create_session(f"tillstar {args.name}") as spark:
        return run(spark, args)
