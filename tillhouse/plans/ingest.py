"""Extract each source to a per-run landing folder, then load it into the run date's raw partition.

Both steps store their metrics in commit metadata. A run restarted with the same id therefore skips
completed steps and still reports the same metrics.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.plans.status import status_from_severities
from tillhouse.quality.feed import summarize_pulls
from tillhouse.quality.load_checks import CHECK_SCHEMA, check_item_floor, check_load
from tillhouse.schemas import TABLE_SCHEMAS, DATABASE_EXTRACTS, RAW_SCHEMAS, to_ddl
from tillhouse.session import cached, create_small_df
from tillhouse.sources import Reader, feed, pages
from tillhouse.steps import run_concurrently, side_by_side
from tillhouse.storage.files import Folder
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import (
    MAX_LANDED_FILE_ROWS,
    UNPARTITIONED,
    JobRun,
    Warehouse,
)

log = logging.getLogger(__name__)

METRICS_SCHEMA = """
    table_name string, ingestion_date date, run_id string, inputs bigint, inputs_rejected bigint,
    rows_loaded bigint, rows_replaced bigint, rows_after bigint, details map<string, bigint>
"""


@dataclass(frozen=True)
class LoadResult:
    """The metrics (``METRICS_SCHEMA``) and check results (``CHECK_SCHEMA``) of one table load."""

    metrics: dict
    checks: list[dict]

    @property
    def status(self) -> str:
        """'ok' if all checks passed, otherwise 'warned' or 'failed' depending on severity."""
        return status_from_severities(
            [check["severity"] for check in self.checks if not check["passed"]]
        )


@dataclass(frozen=True)
class IngestJob:
    """Ingests any of the five sources into a warehouse for a single run.

    Loaded order items are reconciled with the source row count. To catch a truncated source, they
    must also meet a minimum count: ``expected_items`` if set, otherwise the previous load's count.
    """

    warehouse: Warehouse
    sources: Reader
    run: JobRun
    expected_items: int | None = None

    def run_all(self, tables: Sequence[str]) -> None:
        """Land, load and check the tables concurrently, and save the metrics and check results."""
        self.record(run_concurrently(self.warehouse.spark, self.run_one, tables))

    def run_one(self, table: str) -> LoadResult:
        """Land, load and check one raw table."""
        self.land(table)
        self.load(table)
        return self.check(table)

    def land(self, table: str) -> None:
        """Extract a raw table's rows from its source into the run's landing folder."""
        if self._landing(table).exists():
            log.info("%s: already landed by run %s", table, self.run.id)
        elif table == "raw_orders":
            self._land_feed(self.sources("order_feed_pages"))
        elif table == "raw_competitor_prices":
            self._land_pages(self.sources("price_pages"))
        else:
            source_df = self.sources(DATABASE_EXTRACTS[table])
            self._land_rows(table, source_df, inputs=F.count("*"), inputs_rejected=0)

    def load(self, table: str) -> None:
        """Overwrite the run date's partition using only the files landed by this run."""
        raw_table = self.warehouse.table(table)
        if raw_table.notes().get("load") == self._load_name:
            log.info("%s: already loaded by run %s", table, self.run.id)
            return
        store_load(
            raw_table, self._landing(table).read(), self.run.date, load=self._load_name
        )

    def append(self, table: str) -> None:
        """Append the run's landed files to an unpartitioned raw table, at most once per run."""
        raw_table = self.warehouse.table(table, UNPARTITIONED)
        appended_loads = raw_table.notes().get("appended", [])
        if self._load_name not in appended_loads:
            raw_table.append(
                self._landing(table).read(), appended=[*appended_loads, self._load_name]
            )

    def check(self, table: str) -> LoadResult:
        """Validate the load and collect its metrics from the stored rows, not the input."""
        raw_table = self.warehouse.table(table)
        landing_table = self._landing(table)
        details = landing_table.notes() | {"files_landed": landing_table.file_count()}
        load_check = check_load(
            table, raw_table.read([self.run.date]), details["inputs"]
        )
        checks = [load_check.asDict()]
        if table == "raw_order_items":
            checks.append(
                check_item_floor(load_check.row_count, self._item_floor(raw_table))
            )
        metrics = {
            "table_name": table,
            "inputs": details.pop("inputs"),
            "inputs_rejected": details.pop("inputs_rejected"),
            "rows_loaded": load_check.row_count,
            "rows_replaced": raw_table.notes()["rows_replaced"],
            "rows_after": _get_row_count(raw_table),
        }
        log.info("loaded %s %s", metrics, details)
        for check in checks:
            if not check["passed"]:
                log.warning(
                    "%s: %s failed on %s", check["severity"], check["check_name"], table
                )
        return LoadResult(metrics | {"details": list(details.items())}, checks)

    def record(self, results: Sequence[LoadResult]) -> None:
        """Save the run's load metrics and check results."""
        spark = self.warehouse.spark
        metrics_df = create_small_df(
            spark, [result.metrics for result in results], METRICS_SCHEMA
        )
        checks_df = create_small_df(
            spark, [row for result in results for row in result.checks], CHECK_SCHEMA
        )
        with side_by_side(spark) as submit:
            submit(
                self.warehouse.record,
                "load_metrics",
                self.run,
                metrics_df,
                "table_name",
            )
            submit(
                self.warehouse.record, "load_checks", self.run, checks_df, "check_name"
            )

    @property
    def _load_name(self) -> str:
        return f"{self.run.date}/{self.run.id}"

    def _item_floor(self, raw_table: Table) -> int:
        if self.expected_items is not None:
            return self.expected_items
        dates = {*raw_table.partitions(), *raw_table.notes().get("loaded_dates", ())}
        previous_date = max(
            (date for date in dates if date < str(self.run.date)), default=None
        )
        return raw_table.read([previous_date]).count() if previous_date else 0

    def _landing(self, table: str) -> Table:
        return self.warehouse.landing(table, self.run.date, self.run.id)

    def _put(self, table: str, rows: DataFrame) -> None:
        self.warehouse.table(table).put(self.run.stamp(rows), self.run.id)

    def _land_rows(self, table: str, rows: DataFrame, **counts: object) -> None:
        """Commit the landing table. Call this last: a restart treats it as a completion marker."""
        columns = RAW_SCHEMAS[table]
        null_counts = {
            f"nulls_{name}": F.expr(f"count_if({name} IS NULL)") for name in columns
        }
        self._landing(table).overwrite(
            self.run.stamp(rows.select(*columns)), **counts, **null_counts
        )

    def _land_feed(self, responses: DataFrame) -> None:
        classified_df = feed.classify_responses(responses)
        totals_df = summarize_pulls(classified_df).selectExpr(
            "nvl(sum(responses), 0) AS inputs",
            "nvl(sum(responses - pages_read), 0) AS inputs_rejected",
            "nvl(sum(pages_read), 0) AS pages_read",
            "try_sum(reported_total) AS reported_total",
        )
        with side_by_side(self.warehouse.spark) as submit:
            submit(
                self._put,
                "feed_quarantine",
                feed.get_rejected_responses(responses, classified_df),
            )
            counts_future = submit(totals_df.first)
            orders = feed.parse_typed_records(
                feed.get_accepted_responses(responses, classified_df)
            )
        self._land_rows("raw_orders", orders, **counts_future.result().asDict())

    def _land_pages(self, pages_df: DataFrame) -> None:
        with cached(pages.parse_pages(pages_df)) as parsed_df:
            with side_by_side(self.warehouse.spark) as submit:
                submit(self._keep_for_audit, pages_df)
                strategy_counts = dict(parsed_df.groupBy("strategy").count().collect())
                self._put("page_quarantine", pages.get_unparsed_pages(parsed_df))
            unparsed_count = strategy_counts.get(None, 0)
            if unparsed_count:
                log.warning(
                    "%d pages have no readable offer and are quarantined",
                    unparsed_count,
                )
            self._land_rows(
                "raw_competitor_prices",
                pages.explode_offers(parsed_df),
                inputs=sum(strategy_counts.values()),
                inputs_rejected=unparsed_count,
                **{
                    f"pages_by_{name}": strategy_counts.get(name, 0)
                    for name in pages.STRATEGIES
                },
            )

    def _keep_for_audit(self, pages_df: DataFrame) -> None:
        try:
            self._put("page_audit", pages_df)
        except Exception:
            log.warning(
                "the audit copy of the pages failed; the load goes on", exc_info=True
            )


def store_load(
    raw_table: Table, rows: DataFrame, date: dt.date, load: str | None = None
) -> None:
    """Overwrite a raw table's ``date`` partition with ``rows`` and update its running row count."""
    replaced_count = (
        raw_table.read([date]).count() if str(date) in raw_table.partitions() else 0
    )
    raw_table.replace(
        rows,
        [date],
        load=load,
        rows_replaced=replaced_count,
        # Track load dates explicitly, because an empty load creates no partition.
        loaded_dates=sorted({*raw_table.notes().get("loaded_dates", ()), str(date)}),
        **_row_count_metadata(raw_table, _get_row_count(raw_table) - replaced_count),
    )


def _row_count_metadata(raw_table: Table, retained_count: int = 0) -> dict:
    """Return commit metadata that records the table's total row count after the next write."""
    return {
        "row_count": F.count("*") + retained_count,
        "counted_version": raw_table.version() + 1,
    }


def _get_row_count(raw_table: Table) -> int:
    metadata = raw_table.notes()
    is_current = metadata.get("counted_version", 0) == raw_table.version()
    return metadata.get("row_count", 0) if is_current else raw_table.read().count()


def import_raw_tables(
    warehouse: Warehouse, raw_reader: Reader, tables: Sequence[str]
) -> None:
    """Bootstrap a warehouse from raw tables that were loaded elsewhere."""
    if existing_tables := [
        table for table in tables if warehouse.table(table).exists()
    ]:
        raise FileExistsError(f"{warehouse.root} already holds {existing_tables}")

    def copy_table(table: str) -> None:
        warehouse.table(table).overwrite(
            raw_reader(table), **_row_count_metadata(warehouse.table(table))
        )

    run_concurrently(warehouse.spark, copy_table, tables)


def land_runs(
    warehouse: Warehouse, table: str, rows: DataFrame
) -> list[tuple[dt.date, str]]:
    """Split rows into landing folders by ``ingestion_date`` and ``run_id``, and return those pairs.

    This populates the landing area from external loads, using a single write for all runs.
    """
    temp_folder = Folder(
        warehouse.spark, f"{warehouse.root}/landing/_new-{uuid.uuid4().hex}"
    )
    run_key = F.concat_ws("_", "ingestion_date", F.hex("run_id"))
    writer = rows.withColumn("run", run_key).write.option(
        "maxRecordsPerFile", MAX_LANDED_FILE_ROWS
    )
    writer.parquet(temp_folder.path, partitionBy="run")

    def commit_partition(partition_dir: str) -> tuple[dt.date, str]:
        date, _, run_id_hex = partition_dir.removeprefix("run=").partition("_")
        run = dt.date.fromisoformat(date), bytes.fromhex(run_id_hex).decode()
        warehouse.landing(table, *run).adopt(temp_folder, partition_dir, rows.schema)
        return run

    return run_concurrently(warehouse.spark, commit_partition, temp_folder.names())


def reload_from_landing(
    warehouse: Warehouse, table: str, runs: Iterable[tuple[dt.date, str]]
) -> None:
    """Rebuild a raw table using only the landing folders of the given (date, run id) pairs."""
    folders = [
        folder
        for run in set(runs)
        for folder in warehouse.landing(table, *run).folders()
    ]
    df = warehouse.spark.read.schema(to_ddl(TABLE_SCHEMAS[table])).parquet(*folders)
    warehouse.table(table).overwrite(df, load=None, loaded_dates=[])
