"""Run the daily pipeline, a stream or a single job, and manage the warehouse."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.catalogue import JOBS
from tillhouse.plans.daily import STAGES, TABLES, backfill, run_daily_pipeline
from tillhouse.plans.ingest import IngestJob, import_raw_tables, reload_from_landing
from tillhouse.plans.status import BLOCKING_STATUSES
from tillhouse.schemas import DATABASE_EXTRACTS, RAW_TABLES
from tillhouse.session import build_session
from tillhouse.sources.folder import folder_reader
from tillhouse.sources.jdbc import jdbc_reader
from tillhouse.sources.sqlite import sqlite_snapshot
from tillhouse.steps import run_concurrently
from tillhouse.storage.warehouse import JobRun, Warehouse
from tillhouse.streaming import fetches, tables

STREAMS = {
    stream.name: stream
    for stream in (
        tables.ITEMS_STREAM,
        tables.SALES_STREAM,
        tables.FUNNEL_STREAM,
        tables.NULL_RATE_STREAM,
        tables.HISTORY_STREAM,
        fetches.FEED_STREAM,
        fetches.PAGES_STREAM,
    )
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return 1 if a check or test failed at error severity."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "jobs":
        _describe_jobs(arguments.name)
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        return arguments.action(build_session(arguments.master), arguments) or 0
    except (FileNotFoundError, FileExistsError) as error:
        raise SystemExit(f"tillhouse: {error}") from error


def _describe_jobs(name: str | None) -> None:
    if name:
        print(inspect.getdoc(JOBS[name]))
    else:
        for job_name, job in JOBS.items():
            print(f"{job_name:33} {inspect.getdoc(job).splitlines()[0]}")


def _run(spark: SparkSession, arguments: argparse.Namespace) -> int:
    run = (
        JobRun(arguments.date, arguments.run_id)
        if arguments.run_id
        else JobRun(arguments.date)
    )
    print(f"run {run.id} of {run.date}", flush=True)
    warehouse = Warehouse(spark, arguments.warehouse)
    if arguments.database:
        db_tables = [table for table in DATABASE_EXTRACTS if table in arguments.tables]
        _land_database(warehouse, arguments.database, run, db_tables)
    statuses = run_daily_pipeline(
        run,
        folder_reader(spark, arguments.sources),
        warehouse,
        tables=arguments.tables,
        blocking=not arguments.no_blocking,
        full_refresh=arguments.full_refresh,
        expected_items=arguments.expected_items,
        stop_after=arguments.stop_after,
    )
    return _report_statuses(statuses)


def _backfill(spark: SparkSession, arguments: argparse.Namespace) -> int:
    reader = folder_reader(spark, arguments.data)
    warehouse = Warehouse(spark, arguments.warehouse)
    return _report_statuses(
        backfill(JobRun(arguments.date), reader, warehouse, not arguments.no_blocking)
    )


def _report_statuses(statuses: dict[str, str]) -> int:
    for table, status in statuses.items():
        print(f"{table:30}{status}")
    return int(any(status in BLOCKING_STATUSES for status in statuses.values()))


def _land_database(
    warehouse: Warehouse, database: str, run: JobRun, raw_tables: list[str]
) -> None:
    """Land these tables before the run to release the source database as early as possible."""
    spark = warehouse.spark
    if database.startswith("jdbc:"):
        reader_context = nullcontext(jdbc_reader(spark, database))
    else:
        reader_context = sqlite_snapshot(spark, database)
    with reader_context as reader:
        run_concurrently(spark, IngestJob(warehouse, reader, run).land, raw_tables)


def _import(spark: SparkSession, arguments: argparse.Namespace) -> None:
    reader = folder_reader(spark, arguments.data)
    import_raw_tables(Warehouse(spark, arguments.warehouse), reader, RAW_TABLES)


def _reload(spark: SparkSession, arguments: argparse.Namespace) -> None:
    reload_from_landing(
        Warehouse(spark, arguments.warehouse), arguments.table, arguments.runs
    )


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.name]
    run = arguments.date and JobRun(arguments.date)
    options = {"run": run, "cutoff": arguments.cutoff, "training": arguments.training}
    job_kwargs = {name: value for name, value in options.items() if value}
    if unsupported := job_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(
            f"tillhouse: {arguments.name} has no {' or '.join(unsupported)} date"
        )
    _write_or_show(job(spark, arguments.data, **job_kwargs), arguments.output)


def _show_table(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _write_or_show(
        Warehouse(spark, arguments.warehouse).read(arguments.name), arguments.output
    )


def _run_sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, arguments.warehouse)
    warehouse.create_views(
        name for name in warehouse.names() if name in arguments.query.lower()
    )
    _write_or_show(spark.sql(arguments.query), arguments.output)


def _list_unused_folders(spark: SparkSession, arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, arguments.warehouse)
    for name in warehouse.names():
        for folder in warehouse.table(name).unused_folders():
            print(folder)


def _run_stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    stream = STREAMS[arguments.name]
    warehouse = Warehouse(spark, arguments.warehouse)
    if arguments.every:
        query = stream.follow(
            warehouse, arguments.inbox, arguments.every, arguments.batch_files
        )
        query.awaitTermination()
    else:
        stream.drain(warehouse, arguments.inbox, arguments.batch_files)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)


def _parse_landed_run(text: str) -> tuple[dt.date, str]:
    date, run_id = text.split("/", 1)
    return dt.date.fromisoformat(date), run_id


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, action: Callable, summary: str, *folder_options: str):
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        for option in folder_options:
            subparser.add_argument(f"--{option}", required=True, metavar="FOLDER")
        return subparser

    parse_date = dt.date.fromisoformat
    today = dt.datetime.now(dt.UTC).date()
    run_parser = add_command("run", _run, "run the daily job", "sources", "warehouse")
    run_parser.add_argument(
        "--date", type=parse_date, default=today, help="else today in UTC"
    )
    run_parser.add_argument("--run-id", help="give a stopped run's id to resume it")
    run_parser.add_argument(
        "--database", help="SQLite file or JDBC URL for customers, products and items"
    )
    run_parser.add_argument(
        "--tables", nargs="+", choices=TABLES, default=TABLES, metavar="TABLE"
    )
    run_parser.add_argument(
        "--no-blocking", action="store_true", help="build models whatever fails"
    )
    run_parser.add_argument(
        "--full-refresh", action="store_true", help="stage all raw loads anew"
    )
    run_parser.add_argument(
        "--expected-items", type=int, help="least items; else those of the last load"
    )
    run_parser.add_argument("--stop-after", choices=STAGES, default=STAGES[-1])

    backfill_parser = add_command(
        "backfill", _backfill, "add a missed day's raw loads", "data", "warehouse"
    )
    backfill_parser.add_argument("--date", type=parse_date, required=True)
    backfill_parser.add_argument(
        "--no-blocking", action="store_true", help="build models whatever fails"
    )

    stream_parser = add_command(
        "stream",
        _run_stream,
        "process the files that have arrived",
        "inbox",
        "warehouse",
    )
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--every", type=int, metavar="SECONDS", help="keep looking for new files"
    )
    stream_parser.add_argument(
        "--batch-files", type=int, default=1000, help="the most files in a batch"
    )

    jobs_parser = subparsers.add_parser("jobs", help="list the jobs, or describe one")
    jobs_parser.add_argument("name", nargs="?", choices=JOBS, metavar="NAME")
    job_parser = add_command(
        "job", _run_job, "run one job on a data folder or a warehouse", "data"
    )
    job_parser.add_argument("name", choices=JOBS, metavar="NAME")
    job_parser.add_argument(
        "--date", type=parse_date, help="run date, for jobs that load a day"
    )
    job_parser.add_argument(
        "--cutoff", type=parse_date, help="last stored load, for jobs that show a merge"
    )
    job_parser.add_argument(
        "--training",
        type=parse_date,
        nargs=2,
        metavar="DAY",
        help="the forecast's period",
    )
    table_parser = add_command(
        "table", _show_table, "show or export a stored table", "warehouse"
    )
    table_parser.add_argument("name")
    sql_parser = add_command(
        "sql", _run_sql, "query the stored tables by name in Spark SQL", "warehouse"
    )
    sql_parser.add_argument("query")
    for subparser in (job_parser, table_parser, sql_parser):
        subparser.add_argument(
            "--output", help="new folder for the rows as Parquet; else some are shown"
        )

    add_command(
        "import",
        _import,
        "start a warehouse from earlier raw loads",
        "data",
        "warehouse",
    )
    reload_parser = add_command(
        "reload", _reload, "rebuild a raw table from landed runs", "warehouse"
    )
    reload_parser.add_argument("table", choices=RAW_TABLES)
    reload_parser.add_argument(
        "runs", nargs="+", type=_parse_landed_run, metavar="DATE/RUN_ID"
    )
    add_command(
        "unused",
        _list_unused_folders,
        "list the folders that no current table uses",
        "warehouse",
    )
    return parser
