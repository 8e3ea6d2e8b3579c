"""Streaming sinks that update staging tables, customer history, marts and quality checks."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.models.histories import CUSTOMER_HISTORY
from tillhouse.models.items import with_item_day
from tillhouse.models.marts import daily_sales, order_funnel
from tillhouse.models.staging import ITEMS, ORDERS, with_order_day
from tillhouse.operators.upsert import refresh_summary, upsert
from tillhouse.quality.load_checks import null_rate, null_rate_passes
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.stream import Stream


def merge_items(table: Table, raw_items: DataFrame) -> None:
    """Upsert raw items from any load, replacing a stored row only with a higher-ranked one."""
    upsert(
        table,
        with_item_day(ITEMS.staged_with_rank(raw_items)),
        ITEMS.key,
        ITEMS.staged_rank,
    )


def merge_orders(
    table: Table, raw_orders: DataFrame, deletes: DataFrame | None = None
) -> None:
    """Delete the stored orders matching ``deletes``, then upsert raw orders by rank."""
    ranked = with_order_day(ORDERS.staged_with_rank(raw_orders))
    upsert(table, ranked, ORDERS.key, ORDERS.staged_rank, deletes)


def _build_items_sink(warehouse: Warehouse, raw_items: DataFrame) -> DataStreamWriter:
    """Maintain ``live_order_items`` from raw items arriving in any order."""
    items = warehouse.table("live_order_items")
    return raw_items.writeStream.foreachBatch(
        lambda batch, _: merge_items(items, batch)
    )


def _build_sales_sink(warehouse: Warehouse, raw_items: DataFrame) -> DataStreamWriter:
    """Maintain ``live_order_items`` and derive ``live_daily_sales`` using the stored dimensions.

    Dates affected by a micro-batch are recomputed, because a distinct count cannot be updated by
    subtracting an item's previous version.
    """
    items = warehouse.table("live_order_items")
    fact = warehouse.table("live_daily_sales")
    products = warehouse.read("dim_products")
    customers = warehouse.read("dim_customers")
    aggregate_sales = partial(daily_sales, products=products, customers=customers)

    def process_batch(batch: DataFrame, _: int) -> None:
        merge_items(items, batch)
        refresh_summary(fact, items, aggregate_sales, "sale_date")

    return raw_items.writeStream.foreachBatch(process_batch)


def _build_funnel_sink(warehouse: Warehouse, raw_orders: DataFrame) -> DataStreamWriter:
    """Maintain ``live_orders`` and ``live_order_funnel`` from raw orders arriving in any order."""
    orders = warehouse.table("live_orders")
    funnel = warehouse.table("live_order_funnel")

    def process_batch(batch: DataFrame, _: int) -> None:
        merge_orders(orders, batch)
        refresh_summary(funnel, orders, order_funnel, "order_date")

    return raw_orders.writeStream.foreachBatch(process_batch)


def _build_history_sink(
    warehouse: Warehouse, raw_customers: DataFrame
) -> DataStreamWriter:
    """Maintain ``live_customer_history`` from raw customers arriving in any order.

    Raw rows are partitioned by load date, and each micro-batch replays the history from the
    batch's earliest date. Loads that are late, duplicated or split across micro-batches are
    therefore applied in full and in date order.
    """
    loads = warehouse.table("live_raw_customers")
    history = warehouse.table("live_customer_history")

    def process_batch(batch: DataFrame, _: int) -> None:
        previous_version = loads.version()
        loads.append(batch)
        since = min(
            loads.changed_partitions(previous_version), default=str(dt.date.max)
        )
        replay_df = loads.read({date for date in loads.partitions() if date >= since})
        CUSTOMER_HISTORY.apply_loads(
            history, replay_df, reload_from=dt.date.fromisoformat(since)
        )

    return raw_customers.writeStream.foreachBatch(process_batch)


def _build_null_rate_sink(
    warehouse: Warehouse, raw_orders: DataFrame
) -> DataStreamWriter:
    """Maintain the null key check in ``live_null_rate``, with one state row per load."""
    counts = raw_orders.groupBy("ingestion_date").agg(
        F.expr("count(*) AS row_count"),
        F.expr("count_if(customer_id IS NULL) AS null_customers"),
        F.expr("count_if(product_id IS NULL) AS null_products"),
    )
    nulls = F.expr("null_customers + null_products")
    row_count = F.col("row_count")
    checks = counts.withColumns(
        {
            "null_rate": null_rate(nulls, row_count),
            "passed": null_rate_passes(nulls, row_count),
        }
    )
    table = warehouse.table("live_null_rate")
    writer = checks.writeStream.outputMode("complete")
    return writer.foreachBatch(lambda batch, _: table.overwrite(batch))


ITEMS_STREAM = Stream("items", "raw_order_items", _build_items_sink)
SALES_STREAM = Stream("sales", "raw_order_items", _build_sales_sink)
FUNNEL_STREAM = Stream("funnel", "raw_orders", _build_funnel_sink)
HISTORY_STREAM = Stream("history", "raw_customers", _build_history_sink)
NULL_RATE_STREAM = Stream(
    "null-rate", "raw_orders", _build_null_rate_sink, state_partitions=4
)
