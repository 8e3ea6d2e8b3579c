"""The warehouse: one folder per table, and a landing area for each run's extracts."""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.schemas import RAW_TABLES
from tillhouse.session import configure_session
from tillhouse.storage.files import Folder
from tillhouse.storage.table import TableLayout, Table

MAX_LANDED_FILE_ROWS = 200_000

UNPARTITIONED = TableLayout()
BY_INGESTION_DATE = TableLayout("ingestion_date")
BY_RUN = TableLayout("run_id")
BY_BATCH = TableLayout("batch_id")
BY_VERSION_STATE = TableLayout("version_state")
BY_ITEM_DAY = TableLayout(
    "item_day", cluster_by=("customer_id", "product_id", "item_id")
)
BY_ORDER_DATE = TableLayout("order_date", cluster_by=("order_id",))
BY_SALE_DATE = TableLayout("sale_date")

# Tables not listed here are unpartitioned.
TABLE_LAYOUTS = {
    **dict.fromkeys(RAW_TABLES, BY_INGESTION_DATE),
    "stg_order_items": BY_ITEM_DAY,
    "stg_orders": BY_ORDER_DATE,
    "stg_competitor_prices": BY_INGESTION_DATE,
    "fct_daily_sales": BY_SALE_DATE,
    "customer_history": BY_VERSION_STATE,
    "product_price_history": BY_VERSION_STATE,
    "item_quarantine": TableLayout(sparse=True),
    # Audit and quarantine tables written by each run of the daily job.
    "load_metrics": BY_RUN,
    "load_checks": BY_RUN,
    "model_tests": BY_RUN,
    "page_audit": BY_RUN,
    "page_quarantine": TableLayout("run_id", sparse=True),
    "feed_quarantine": TableLayout("run_id", sparse=True),
    # Tables maintained by the streaming jobs.
    "live_raw_customers": BY_INGESTION_DATE,
    "live_customer_history": BY_VERSION_STATE,
    "live_order_items": BY_ITEM_DAY,
    "live_orders": BY_ORDER_DATE,
    "live_feed_orders": BY_ORDER_DATE,
    "live_feed_responses": BY_BATCH,
    "live_feed_records": BY_BATCH,
    "live_feed_quarantine": BY_BATCH,
    "live_offers": BY_BATCH,
    "live_page_quarantine": BY_BATCH,
    "live_page_tallies": BY_BATCH,
}


@dataclass(frozen=True)
class JobRun:
    """One run of the daily job. The date is fixed up front, so a run may cross midnight."""

    date: dt.date
    id: str = field(default_factory=lambda: uuid.uuid4().hex[:12])

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", self.id):
            raise ValueError(
                f"run id {self.id!r} must consist of letters, digits, '-' and '_'"
            )

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add this run's ``ingestion_date`` and ``run_id`` lineage columns."""
        return df.withColumns(
            {"ingestion_date": F.lit(self.date), "run_id": F.lit(self.id)}
        )


class Warehouse:
    """A catalog of the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure_session(spark)
        self.root = root.rstrip("/")
        self._tables: dict[tuple[str, TableLayout], Table] = {}

    def table(self, name: str, layout: TableLayout | None = None) -> Table:
        """Return the named table, using its configured layout unless ``layout`` is given."""
        layout = layout or TABLE_LAYOUTS.get(name, UNPARTITIONED)
        if (name, layout) not in self._tables:
            self._tables[name, layout] = Table(
                self.spark, f"{self.root}/{name}", layout
            )
        return self._tables[name, layout]

    def names(self) -> list[str]:
        """Return the names of all tables with at least one commit."""
        return [
            name
            for name in Folder(self.spark, self.root).names()
            if self.table(name).exists()
        ]

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table."""
        return self.table(name).read()

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df``, unpartitioned, and read it back."""
        table = self.table(name, UNPARTITIONED)
        table.overwrite(df)
        return table.read()

    def record(self, name: str, run: JobRun, df: DataFrame, key_col: str) -> None:
        """Upsert ``df`` into the run's partition, replacing rows that match on ``key_col``."""
        table, df = self.table(name), run.stamp(df)
        if run.id in table.partitions():
            df = df.unionByName(table.read([run.id]).join(df, key_col, "left_anti"))
        table.put(df, run.id)

    def create_views(self, names: Iterable[str]) -> None:
        """Register each table's current snapshot as a temporary view with the same name."""
        for name in names:
            self.read(name).createOrReplaceTempView(name)

    def landing(self, name: str, date: dt.date, run_id: str) -> Table:
        """Return the landing table for a run's raw extract, with a cap on rows per file."""
        folder = f"landing/{name}/dt={date}/run_id={quote(run_id, safe='')}"
        return self.table(folder, TableLayout(max_file_rows=MAX_LANDED_FILE_ROWS))

    def failing_rows(self, model: str) -> Table:
        """Return the table of rows that failed a model's most recent test run."""
        return self.table(f"{model}_failures", TableLayout(sparse=True))
