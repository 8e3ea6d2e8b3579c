"""Jobs that update tables incrementally across multiple runs."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.shop import DEFAULT_RUN, ShopDataset
from tillhouse.models.histories import (
    CUSTOMER_HISTORY,
    PRODUCT_HISTORY,
    RUN_TIME_UTC,
    HistoryModel,
)
from tillhouse.models.items import get_high_water_mark, merge_new_items, read_items
from tillhouse.models.marts import daily_sales
from tillhouse.models.staging import CUSTOMERS
from tillhouse.operators.history import get_load_dates
from tillhouse.operators.upsert import refresh_summary
from tillhouse.plans.daily import run_daily_pipeline
from tillhouse.plans.ingest import IngestJob
from tillhouse.reports.changes import fact_changes, merge_outcomes
from tillhouse.reports.customers import snapshot_outcomes
from tillhouse.reports.layout import daily_partition_stats
from tillhouse.steps import side_by_side
from tillhouse.storage.warehouse import JobRun

# Last load date in the initial table, for jobs that report the effect of merging later loads.
DEFAULT_CUTOFF = dt.date(2025, 5, 31)


def _filter_loads_through(raw: DataFrame, date: dt.date) -> DataFrame:
    return raw.filter(f"ingestion_date <= DATE '{date}'")


def _get_raw_snapshots(raw: DataFrame) -> list[DataFrame]:
    """Return snapshots of the raw table before and after its latest load."""
    return [_filter_loads_through(raw, date) for date in get_load_dates(raw)[-2:]] or [
        raw
    ]


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage one typed row per item in two runs: write the earlier loads, then merge the latest.

    The second run reads only loads after the table's high-water mark and rewrites only the date
    partitions that items move into or out of. Items that age out of the source are retained.
    """
    shop = ShopDataset(spark, data_dir)
    table = shop.new_warehouse().table("stg_order_items")
    for raw in _get_raw_snapshots(shop.read("raw_order_items")):
        merge_new_items(table, raw)
    return read_items(table)


def items_incremental_merge(
    spark: SparkSession, data_dir: str, cutoff: dt.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Merge all loads after ``cutoff`` in one run and report the outcome for each item.

    This simulates a catch-up run after missed days. ``outcome`` is 'inserted', 'updated',
    'refreshed' (redelivered with the same values) or 'untouched'.
    """
    shop = ShopDataset(spark, data_dir)
    table = shop.new_warehouse().table("stg_order_items")
    raw = shop.read("raw_order_items")
    merge_new_items(table, _filter_loads_through(raw, cutoff))
    before_df = read_items(table)
    high_water_mark = get_high_water_mark(table)
    merge_new_items(table, raw)
    return merge_outcomes(before_df, read_items(table), high_water_mark)


def items_same_day_reload(
    spark: SparkSession, data_dir: str, run: JobRun = DEFAULT_RUN
) -> DataFrame:
    """Replace and restage an already merged load, and return the staged items.

    The high-water mark alone would skip the new load because it has the same date. Its rows are
    upserted, so items that appear only in the old load are retained.
    """
    shop = ShopDataset(spark, data_dir)
    warehouse = shop.new_warehouse(["raw_order_items"])
    table = warehouse.table("stg_order_items")
    with side_by_side(spark) as submit:
        submit(merge_new_items, table, warehouse.read("raw_order_items"))
        submit(IngestJob(warehouse, shop.read, run).run_all, ["raw_order_items"])
    merge_new_items(table, warehouse.read("raw_order_items"), reload_from=run.date)
    return read_items(table)


def items_by_day_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write items partitioned by day and clustered by customer and product; return partition stats.

    The stats show each partition's size and how many files a single-day read opens. Undated items
    go to the null partition.
    """
    shop = ShopDataset(spark, data_dir)
    table = shop.new_warehouse().table("stg_order_items")
    merge_new_items(table, shop.read("raw_order_items"))
    return daily_partition_stats(table.read())


def fct_sales_refresh(
    spark: SparkSession, data_dir: str, cutoff: dt.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Refresh only the fact partitions affected by loads after ``cutoff`` and return the changes.

    The dimensions stay fixed, and the resulting fact table matches a full rebuild. Each changed row
    is an 'insert', 'update' or 'delete', with its item count and revenue before and after.
    """
    shop = ShopDataset(spark, data_dir)
    warehouse = shop.new_warehouse()
    raw = shop.read("raw_order_items")
    items_table = warehouse.table("stg_order_items")
    fact_table = warehouse.table("fct_daily_sales")
    with side_by_side(spark) as submit:
        submit(merge_new_items, items_table, _filter_loads_through(raw, cutoff))
        products_future = submit(warehouse.publish, "stg_products", shop.products())
        customers_future = submit(warehouse.publish, "stg_customers", shop.customers())
    summarize = partial(
        daily_sales,
        products=products_future.result(),
        customers=customers_future.result(),
    )
    refresh_summary(fact_table, items_table, summarize, "sale_date")
    before_df = fact_table.read()

    merge_new_items(items_table, raw)
    refresh_summary(fact_table, items_table, summarize, "sale_date")
    return fact_changes(before_df, fact_table.read())


def _build_customer_history(
    spark: SparkSession, data_dir: str, history: HistoryModel
) -> DataFrame:
    shop = ShopDataset(spark, data_dir)
    table = shop.new_warehouse().table(history.name)
    for raw in _get_raw_snapshots(shop.read(history.entity.raw_table)):
        history.apply_loads(table, raw)
    return history.read(table)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 customer history, tracking name, email, city, state and segment.

    Each load takes effect at 09:00 UTC on its date. A customer's versions cover contiguous
    intervals from ``valid_from`` to ``valid_to``, which is null for the current version.
    """
    return _build_customer_history(spark, data_dir, CUSTOMER_HISTORY)


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 product history, tracking category, list price and active flag.

    Change detection compares staged values, so reformatting a price does not create a version. Use
    it for point-in-time list price lookups.
    """
    return _build_customer_history(spark, data_dir, PRODUCT_HISTORY)


def customer_history_next_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the customer extract on the day after the last load and report per-customer outcomes.

    ``outcome`` is 'new', 'changed' (see ``changed_columns``), 'unchanged' or 'absent'. An absent
    customer is no longer in the source, but their current version stays open.
    """
    shop = ShopDataset(spark, data_dir)
    table = shop.new_warehouse().table(CUSTOMER_HISTORY.name)
    raw = shop.read("raw_customers")
    CUSTOMER_HISTORY.apply_loads(table, raw)
    run = JobRun(
        max(get_load_dates(raw), default=DEFAULT_RUN.date) + dt.timedelta(days=1)
    )
    run_at = dt.datetime.combine(run.date, RUN_TIME_UTC)
    snapshot_df = CUSTOMERS.staged(run.stamp(shop.read("src_customers")))
    CUSTOMER_HISTORY.apply_snapshot(table, snapshot_df, run_at)
    return snapshot_outcomes(CUSTOMER_HISTORY.read(table), snapshot_df, run_at)


def customer_history_same_day_reload(
    spark: SparkSession, data_dir: str, run: JobRun = DEFAULT_RUN
) -> DataFrame:
    """Replace an already applied load with the extract and return the customer history.

    The replaced load is fully reverted: its versions are updated or deleted, and versions it closed
    are reopened if the values no longer differ. The customer dimension is then republished.
    """
    shop = ShopDataset(spark, data_dir)
    models = [CUSTOMER_HISTORY.name, "dim_customers"]
    warehouse = shop.new_warehouse(["raw_customers"])
    run_daily_pipeline(
        JobRun(run.date), shop.read, warehouse, tables=[CUSTOMER_HISTORY.name]
    )
    run_daily_pipeline(
        run, shop.read, warehouse, tables=["raw_customers", *models], blocking=False
    )
    return CUSTOMER_HISTORY.read(warehouse.table(CUSTOMER_HISTORY.name))
