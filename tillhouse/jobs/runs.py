"""Jobs that run the daily pipeline and the model build against a copy of the raw tables."""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.jobs.shop import DEFAULT_RUN, ShopDataset
from tillhouse.plans.build import ModelBuilder
from tillhouse.plans.daily import (
    backfill,
    collect_table_stats,
    summarize_changes_since,
    run_daily_pipeline,
    get_table_versions,
)
from tillhouse.plans.ingest import import_raw_tables
from tillhouse.plans.status import OK
from tillhouse.schemas import RAW_TABLES
from tillhouse.sources.folder import folder_reader
from tillhouse.storage.warehouse import JobRun

RERUN_ID = "f5e4d3c2b1a0"
NEXT_RUN_ID = "1b2c3d4e5f60"
MISSED_RUN = JobRun(dt.date(2025, 5, 31), "2c3d4e5f6071")
PRICE_GAP_REFRESH = ("raw_products", "stg_products", "dim_products", "mart_price_gap")


def daily_run(
    spark: SparkSession, data_dir: str, run: JobRun = DEFAULT_RUN
) -> DataFrame:
    """Run the daily pipeline in non-blocking mode and return each table's row count and revenue.

    The warehouse starts with only the raw tables. Failed checks and tests are recorded, but every
    model is built. ``revenue`` is populated for the sales fact and the order funnel.
    """
    shop = ShopDataset(spark, data_dir)
    warehouse = shop.new_warehouse(RAW_TABLES)
    run_daily_pipeline(run, shop.read, warehouse, blocking=False)
    return collect_table_stats(warehouse, run).drop("rows_of_run")


def daily_run_repeated(
    spark: SparkSession, data_dir: str, run: JobRun = DEFAULT_RUN
) -> DataFrame:
    """Run the same date twice with different run ids to show that reruns are idempotent.

    Returns each table's row count after each run. For tables with lineage columns,
    ``restamped_rows`` counts the rows tagged with the second run's id.
    """
    shop = ShopDataset(spark, data_dir)
    warehouse = shop.new_warehouse(RAW_TABLES)
    run_daily_pipeline(run, shop.read, warehouse, blocking=False)
    first_stats = collect_table_stats(warehouse, run).selectExpr(
        "table_name", "row_count AS first_rows"
    )
    rerun = JobRun(run.date, RERUN_ID)
    run_daily_pipeline(rerun, shop.read, warehouse, blocking=False)
    second_stats = collect_table_stats(warehouse, rerun).selectExpr(
        "table_name", "row_count AS second_rows", "rows_of_run AS restamped_rows"
    )
    return first_stats.join(second_stats, "table_name")


def daily_run_resumed(
    spark: SparkSession, data_dir: str, run: JobRun = DEFAULT_RUN
) -> DataFrame:
    """Stop and resume the pipeline after landing and after staging, then return the sales fact.

    Each restart uses only the run date, run id and persisted state. The result matches an
    uninterrupted run, so recovering from an outage needs no cleanup.
    """
    shop = ShopDataset(spark, data_dir)
    warehouse = shop.new_warehouse(RAW_TABLES)
    run_daily_pipeline(run, shop.read, warehouse, blocking=False, stop_after="landing")
    run_daily_pipeline(run, shop.read, warehouse, blocking=False, stop_after="staging")
    run_daily_pipeline(run, shop.read, warehouse, blocking=False)
    return warehouse.read("fct_daily_sales")


def daily_run_next_day(
    spark: SparkSession, data_dir: str, run: JobRun = DEFAULT_RUN
) -> DataFrame:
    """Run two consecutive days, the second from the ``_next`` sources, and summarize the changes.

    The second run is the usual incremental case: it merges one new load into existing tables.
    Returns row counts before and after per table, ``new_rows`` not present before, and whether
    each new raw load passed its checks. The item count must reach 99.9% of the previous day's.
    """
    shop = ShopDataset(spark, data_dir)
    warehouse = shop.new_warehouse(RAW_TABLES)
    run_daily_pipeline(run, shop.read, warehouse, blocking=False)
    prev_versions = get_table_versions(warehouse)
    next_run = JobRun(run.date + dt.timedelta(days=1), NEXT_RUN_ID)
    statuses = run_daily_pipeline(
        next_run, folder_reader(spark, data_dir, "_next"), warehouse, blocking=False
    )
    passed_exprs = (
        F.when(F.col("table_name") == name, statuses[name] == OK) for name in RAW_TABLES
    )
    return summarize_changes_since(warehouse, prev_versions).withColumn(
        "check_passed", F.coalesce(*passed_exprs)
    )


def warehouse_backfill(
    spark: SparkSession, data_dir: str, run: JobRun = MISSED_RUN
) -> DataFrame:
    """Build the warehouse without one day's loads, backfill them, and summarize the changes.

    Backfilled rows never overwrite rows from later loads, and the customer history is replayed
    from that date, so every model matches an in-order build. Returns row counts before and after
    per table, and ``new_rows`` not present before.
    """
    shop = ShopDataset(spark, data_dir)
    is_on_time = F.col("ingestion_date") != run.date
    warehouse = shop.new_warehouse()
    import_raw_tables(
        warehouse, lambda name: shop.read(name).filter(is_on_time), RAW_TABLES
    )
    ModelBuilder(warehouse, DEFAULT_RUN, blocking=False).run_all()
    prev_versions = get_table_versions(warehouse)
    backfill(run, shop.read, warehouse, blocking=False)
    return summarize_changes_since(warehouse, prev_versions)


def selected_tables_run(
    spark: SparkSession,
    data_dir: str,
    tables: Collection[str] = PRICE_GAP_REFRESH,
    run: JobRun = DEFAULT_RUN,
) -> DataFrame:
    """Build the warehouse, refresh only ``tables``, and return the price gap mart.

    By default this ingests a new catalogue and propagates it to the price gap mart. The sales fact
    is not refreshed, even though one of its upstream tables changes.
    """
    shop = ShopDataset(spark, data_dir)
    warehouse = shop.new_warehouse(RAW_TABLES)
    ModelBuilder(warehouse, JobRun(run.date), blocking=False).run_all()
    run_daily_pipeline(run, shop.read, warehouse, tables=tables, blocking=False)
    return warehouse.read("mart_price_gap")


def warehouse_build(
    spark: SparkSession, data_dir: str, run: JobRun = DEFAULT_RUN
) -> DataFrame:
    """Build and test all models in blocking mode, and report which passed, failed or were skipped.

    A model that fails an error-severity test is still written, but its downstream models are
    skipped. Skipped models have no ``row_count`` or ``failing_tests``.
    """
    shop = ShopDataset(spark, data_dir)
    builder = ModelBuilder(shop.new_warehouse(), run, raw=shop.read)
    return builder.report(builder.run_all())


def model_test_report(
    spark: SparkSession, data_dir: str, run: JobRun = DEFAULT_RUN
) -> DataFrame:
    """Build all models in non-blocking mode and return the stored result of every test.

    ``failures`` counts failing values for uniqueness and accepted-values tests, and failing rows
    for all others. ``status`` is 'pass' or the test's severity.
    """
    shop = ShopDataset(spark, data_dir)
    warehouse = shop.new_warehouse()
    ModelBuilder(warehouse, run, blocking=False, raw=shop.read).run_all()
    return warehouse.read("model_tests").drop("ingestion_date", "run_id")
