"""The command line: refresh a warehouse, query it, run a single job, or run a stream."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from playledger.audits.star import check_integrity
from playledger.changes.star import merge_into_star
from playledger.operators.expectations import RuleViolation
from playledger.plans import refresh, tables
from playledger.plans.catalog import Catalog
from playledger.plans.scorecard import publish_scorecard
from playledger.plans.silver import MIN_SALES_MILLIONS, CleaningConfig
from playledger.registry import all_jobs
from playledger.reports.stored import STAR_REPORTS, run_star_report
from playledger.session import build_session
from playledger.sources.api_pages import read_pages
from playledger.sources.raw import RawTables
from playledger.sources.warehouse import Warehouse, closing_scratch_warehouses
from playledger.streaming.inbox import STREAMS, Inbox


@closing_scratch_warehouses()
def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, and show its result or write it to `--output`."""
    options = _build_parser().parse_args(arguments)
    if options.command == "jobs":
        for name, job in sorted(all_jobs().items()):
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("playledger").setLevel(logging.INFO)
    try:
        result_df = options.handler(
            SparkSession.getActiveSession() or build_session(), options
        )
    except RuleViolation as violation:
        raise SystemExit(f"The update was refused: {violation}") from violation
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=False)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, options.warehouse, options.name)
    refresh_args = options.run_id, CleaningConfig(
        options.min_sales, options.exact_units
    )
    if options.tables:
        raw = RawTables(spark, options.tables)
        return refresh.refresh_from_tables(warehouse, raw, *refresh_args)
    if options.files:
        return refresh.refresh_from_files(warehouse, *options.files, *refresh_args)
    return refresh.refresh_from_responses(warehouse, *options.responses, *refresh_args)


def _merge(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, options.warehouse, options.name)
    raw = RawTables(spark, options.tables)
    cleaning_config = CleaningConfig(options.min_sales, options.exact_units)
    pages = read_pages(spark, options.pages) if options.pages else None
    return merge_into_star(
        warehouse, raw.revisions, Catalog.of(raw), cleaning_config, pages
    )


def _report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return run_star_report(
        Warehouse(spark, options.warehouse, options.name), options.report
    )


def _audit(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return check_integrity(Warehouse(spark, options.warehouse, options.name))


def _list_obsolete(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, options.warehouse, options.name)
    folders = [
        (path,) for table in tables.ALL for path in warehouse.obsolete_folders(table)
    ]
    return spark.createDataFrame(folders, "folder string")


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, options.warehouse, options.name)
    for table in filter(warehouse.exists, tables.ALL):
        warehouse.attach(table)
    if warehouse.exists(tables.FACT):
        publish_scorecard(warehouse)
    return spark.sql(options.query)


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = all_jobs()[options.job]
    if not options.warehouse:
        return job(spark, options.tables)
    if "target" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{options.job} stores no table; use --output to keep its result"
        )
    return job(spark, options.tables, Warehouse(spark, options.warehouse, options.name))


def _stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = STREAMS[options.stream](
        Inbox(spark, options.inbox, options.batch_size), options.target
    )
    job.start(options.every, options.partitions).awaitTermination()
    return job.read()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="playledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs")

    def add_command(name, handler, summary, warehouse="required"):
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.set_defaults(handler=handler)
        if warehouse:
            command.add_argument(
                "--warehouse", required=warehouse == "required", help="its folder"
            )
            command.add_argument(
                "--name", default="market", help="prefix of its databases"
            )
        command.add_argument("--output", help="a new folder for the result, as Parquet")
        command.add_argument(
            "--rows", type=int, default=20, help="rows to show without --output"
        )
        return command

    def add_cleaning_arguments(command):
        command.add_argument(
            "--min-sales", type=float, default=MIN_SALES_MILLIONS, help="millions"
        )
        command.add_argument(
            "--exact-units", action="store_true", help="don't truncate units"
        )

    command = add_command(
        "refresh", _refresh, "rebuild a warehouse and show its scorecard"
    )
    inputs = command.add_mutually_exclusive_group(required=True)
    inputs.add_argument("--tables", help="folder of raw Parquet tables")
    inputs.add_argument(
        "--files", nargs=2, metavar=("CSV", "PAGES"), help="chart and landed pages"
    )
    inputs.add_argument(
        "--responses", nargs=2, metavar=("CSV", "JSON"), help="chart and bodies"
    )
    command.add_argument("--run-id", help="give the id of a stopped run to resume it")
    add_cleaning_arguments(command)

    command = add_command(
        "merge", _merge, "merge corrections and pages into the stored star"
    )
    command.add_argument(
        "--tables", required=True, help="folder of corrections and the catalog"
    )
    command.add_argument("--pages", help="folder of newly landed catalog pages")
    add_cleaning_arguments(command)

    command = add_command("report", _report, "run a report on a warehouse's star")
    command.add_argument("report", choices=STAR_REPORTS)

    add_command("audit", _audit, "check the keys and references of a warehouse's star")
    add_command(
        "obsolete", _list_obsolete, "list the folders of replaced table versions"
    )

    command = add_command("sql", _sql, "run Spark SQL on a warehouse")
    command.add_argument("query")

    command = add_command(
        "run", _run, "run one job on raw tables", warehouse="optional"
    )
    command.add_argument(
        "job", choices=all_jobs(), metavar="job", help="see the jobs command"
    )
    command.add_argument("--tables", required=True, help="folder of raw Parquet tables")

    command = add_command("stream", _stream, "process arriving files", warehouse=None)
    command.add_argument("stream", choices=STREAMS)
    command.add_argument(
        "--inbox", required=True, help="folder with one subfolder per source"
    )
    command.add_argument(
        "--target", required=True, help="folder for the tables and saved progress"
    )
    command.add_argument(
        "--every", help="keep running at an interval, such as '1 minute'"
    )
    command.add_argument(
        "--batch-size", type=int, help="most bytes of files in one micro-batch"
    )
    command.add_argument(
        "--partitions", type=int, help="of the state; fixed at the first start"
    )
    return parser
