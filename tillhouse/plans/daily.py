"""The daily job: ingest the five sources, check them, then build and test every model."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import MONEY_TYPE
from tillhouse.operators.joins import union_all, find_unmatched_rows
from tillhouse.plans.build import MODELS, ModelBuilder
from tillhouse.plans.ingest import IngestJob, store_load
from tillhouse.schemas import RAW_TABLES
from tillhouse.sources import Reader
from tillhouse.steps import run_concurrently, side_by_side
from tillhouse.storage.warehouse import JobRun, Warehouse

TABLES = (*RAW_TABLES, *MODELS)
STAGES = ("landing", "loading", "staging", "marts")

# These models keep ingestion_date only to order merges; it is not business data.
_MODELS_WITH_INGESTION_DATE = ("stg_customers", "stg_products", "stg_orders")


def run_daily_pipeline(
    run: JobRun,
    sources: Reader,
    warehouse: Warehouse,
    *,
    tables: Collection[str] = TABLES,
    blocking: bool = True,
    full_refresh: bool = False,
    expected_items: int | None = None,
    stop_after: str = STAGES[-1],
) -> dict[str, str]:
    """Refresh only the given ``tables``, in dependency order, and return their statuses.

    Every step is a single atomic commit and is idempotent. After a crash or a ``stop_after``,
    calling this again with the same run resumes from persisted state alone. A different run id on
    the same date re-extracts and replaces that day's loads. ``blocking`` and ``full_refresh`` are
    passed to ``ModelBuilder``, and ``expected_items`` to ``IngestJob``.
    """
    if unknown := set(tables) - set(TABLES):
        raise ValueError(
            f"unknown tables {sorted(unknown)}; choose from {list(TABLES)}"
        )
    stages = STAGES[: STAGES.index(stop_after) + 1]
    raw_tables = [name for name in RAW_TABLES if name in tables]
    models = [
        name for name in MODELS if name in tables and _get_model_stage(name) in stages
    ]

    ingest_job = IngestJob(warehouse, sources, run, expected_items)
    if "loading" not in stages:
        run_concurrently(warehouse.spark, ingest_job.land, raw_tables)
        return {}
    builder = ModelBuilder(warehouse, run, blocking, full_refresh)
    with side_by_side(warehouse.spark) as submit:
        ingest_futures = {
            table: submit(ingest_job.run_one, table) for table in raw_tables
        }
        if ingest_futures:
            submit(
                lambda: ingest_job.record(
                    [future.result() for future in ingest_futures.values()]
                )
            )
        model_results = builder.run_all(models, ingest_futures) if models else {}
    results = {
        table: future.result() for table, future in ingest_futures.items()
    } | model_results
    return {table: result.status for table, result in results.items()}


def backfill(
    run: JobRun, raw_reader: Reader, warehouse: Warehouse, blocking: bool = True
) -> dict[str, str]:
    """Load a missed day's raw data as is, refresh all models, and return their statuses.

    Raw tables from ``raw_reader`` are filtered to the run date, and skipped if no rows match.
    The models end up as if the loads had arrived in order, and rerunning changes no rows.
    """

    def backfill_table(table: str) -> None:
        df = raw_reader(table).filter(F.col("ingestion_date") == run.date)
        if not df.isEmpty():
            store_load(warehouse.table(table), df, run.date)

    run_concurrently(warehouse.spark, backfill_table, RAW_TABLES)
    return run_daily_pipeline(
        run, raw_reader, warehouse, tables=MODELS, blocking=blocking
    )


def _get_model_stage(model: str) -> str:
    return "marts" if model.startswith(("dim_", "fct_", "mart_")) else "staging"


def collect_table_stats(warehouse: Warehouse, run: JobRun) -> DataFrame:
    """Return each table's row count and, where applicable, its revenue and this run's row count."""

    def compute_stats(name: str) -> DataFrame:
        df = warehouse.read(name)
        run_count_sql = (
            f"count_if(run_id = '{run.id}')" if "run_id" in df.columns else "NULL"
        )
        return df.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            _revenue_sql(df),
            f"bigint({run_count_sql}) AS rows_of_run",
        )

    return union_all(run_concurrently(warehouse.spark, compute_stats, TABLES))


def get_table_versions(warehouse: Warehouse) -> dict[str, int]:
    """Return the current version of each table, for use with ``summarize_changes_since``."""
    return {name: warehouse.table(name).version() for name in TABLES}


def summarize_changes_since(
    warehouse: Warehouse, versions: Mapping[str, int]
) -> DataFrame:
    """Return each table's baseline and current row counts, ``new_rows``, and revenue.

    ``new_rows`` counts rows with no identical row in the baseline version. Only rewritten
    partitions are compared; new partitions are just counted. ``new_rows`` is NULL for the price gap
    mart, because the last digits of its averages vary between computations.
    """

    def summarize_table_changes(name: str) -> DataFrame:
        table = warehouse.table(name)
        base_version = versions[name]
        current_df = table.read()
        changed_partitions = table.changed_partitions(base_version)
        if name in _MODELS_WITH_INGESTION_DATE:
            current_df = current_df.drop("ingestion_date")
        added_partitions = (
            changed_partitions - table.partitions(base_version)
            if table.layout.partition_by
            else set()
        )
        metric_dfs = [
            table.read(added_partitions).selectExpr("1 AS growth", "1 AS unseen"),
            current_df.selectExpr(
                "1 AS stored", *{"revenue"}.intersection(current_df.columns)
            ),
        ]
        if rewritten := changed_partitions - added_partitions:
            old_df = table.read(rewritten, base_version)
            new_df = table.read(rewritten).select(*current_df.columns)
            metric_dfs += [
                old_df.selectExpr("-1 AS growth"),
                new_df.selectExpr("1 AS growth"),
                find_unmatched_rows(new_df, old_df).selectExpr("1 AS unseen"),
            ]
        return union_all(metric_dfs).selectExpr(
            f"'{name}' AS table_name",
            "count(stored) - nvl(sum(growth), 0) AS rows_before",
            "count(stored) AS rows_after",
            f"if('{name}' = 'mart_price_gap', NULL, nvl(sum(unseen), 0)) AS new_rows",
            _revenue_sql(current_df),
        )

    return union_all(run_concurrently(warehouse.spark, summarize_table_changes, TABLES))


def _revenue_sql(df: DataFrame) -> str:
    total_sql = "sum(revenue)" if "revenue" in df.columns else "NULL"
    return f"CAST({total_sql} AS {MONEY_TYPE}) AS revenue"
