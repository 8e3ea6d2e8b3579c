"""Streaming jobs, each backfilled by replaying a stored table across several query restarts."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.shop import ShopDataset
from tillhouse.models.histories import CUSTOMER_HISTORY, current_customers
from tillhouse.models.items import read_items
from tillhouse.models.staging import ORDERS
from tillhouse.reports.sites import window_metrics
from tillhouse.steps import run_concurrently
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming import fetches, tables
from tillhouse.streaming.stream import Stream


def _replay_stream(spark: SparkSession, data_dir: str, stream: Stream) -> Warehouse:
    shop = ShopDataset(spark, data_dir)
    warehouse = shop.new_warehouse()
    stream.replay(warehouse, shop.read(stream.table))
    return warehouse


def stream_order_items_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged items from a stream of raw item files.

    Rows may be duplicated or arrive out of order. An incoming row replaces the stored row only if
    it ranks higher in the deduplication order, so the result matches the daily job.
    """
    warehouse = _replay_stream(spark, data_dir, tables.ITEMS_STREAM)
    return read_items(warehouse.table("live_order_items"))


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the daily sales fact from streamed raw items; corrections replace earlier versions.

    The dimensions are built first and remain static. After each micro-batch, all affected dates
    are recomputed, regardless of age.
    """
    shop = ShopDataset(spark, data_dir)
    warehouse = shop.new_warehouse()
    dimensions = {
        "dim_products": shop.products(),
        "dim_customers": current_customers(
            CUSTOMER_HISTORY.of_loads(shop.read("raw_customers"))
        ),
    }
    run_concurrently(
        spark,
        lambda name: warehouse.table(name).overwrite(dimensions[name]),
        dimensions,
    )
    tables.SALES_STREAM.replay(warehouse, shop.read("raw_order_items"))
    return warehouse.read("live_daily_sales")


def stream_order_status_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the order funnel from streamed raw orders as their statuses change.

    A newer version retracts the order from its previous date and status, and empty groups are
    deleted.
    """
    return _replay_stream(spark, data_dir, tables.FUNNEL_STREAM).read(
        "live_order_funnel"
    )


def stream_orders_null_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the null rate of customer and product keys as order loads arrive.

    Applies the daily check to each load before the load is complete. A failure is a warning and
    never stops the stream.
    """
    return _replay_stream(spark, data_dir, tables.NULL_RATE_STREAM).read(
        "live_null_rate"
    )


def stream_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the SCD Type 2 customer history from a stream of full extracts.

    Each load is treated as a separate run, so versions that open and close within one micro-batch
    are preserved. Late or split loads are replayed in load order.
    """
    warehouse = _replay_stream(spark, data_dir, tables.HISTORY_STREAM)
    return CUSTOMER_HISTORY.read(warehouse.table("live_customer_history"))


def stream_feed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest typed version of each order, directly from a stream of fetched feed pages.

    Pages are validated as in the daily load, even when a pull spans micro-batches, and rejected
    responses are quarantined.
    """
    warehouse = _replay_stream(spark, data_dir, fetches.FEED_STREAM)
    return warehouse.read("live_feed_orders").select(*ORDERS.columns)


def stream_price_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute offer yield and mean price per site in ten-minute windows as pages are fetched.

    The stream also stores offers and quarantines unparseable pages, so a broken site is detected
    within minutes instead of the next morning.
    """
    warehouse = _replay_stream(spark, data_dir, fetches.PAGES_STREAM)
    return window_metrics(warehouse.read("live_page_tallies"))
