"""Ingestion jobs for the five sources, each run against a copy of its raw table."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.shop import DEFAULT_RUN, ShopDataset
from tillhouse.plans.ingest import IngestJob
from tillhouse.schemas import RAW_TABLES
from tillhouse.storage.warehouse import UNPARTITIONED, JobRun


def _ingest(spark: SparkSession, data_dir: str, table: str, run: JobRun) -> DataFrame:
    shop = ShopDataset(spark, data_dir)
    warehouse = shop.new_warehouse([table])
    IngestJob(warehouse, shop.read, run).run_all([table])
    return warehouse.read(table)


def ingest_customers(
    spark: SparkSession, data_dir: str, run: JobRun = DEFAULT_RUN
) -> DataFrame:
    """Overwrite the run date's partition with the full customer extract and return the raw table.

    Rows are not cleaned, filtered or deduplicated, so staging can always be rebuilt from the
    original source data. An empty load fails its check at error severity.
    """
    return _ingest(spark, data_dir, "raw_customers", run)


def ingest_products(
    spark: SparkSession, data_dir: str, run: JobRun = DEFAULT_RUN
) -> DataFrame:
    """Overwrite the run date's partition with the full product extract and return the raw table.

    Rows are stored as received, so prices and flags remain strings until staging. Other partitions
    are unchanged. An empty load fails its check at error severity.
    """
    return _ingest(spark, data_dir, "raw_products", run)


def ingest_order_items(
    spark: SparkSession, data_dir: str, run: JobRun = DEFAULT_RUN
) -> DataFrame:
    """Overwrite the run date's partition with the order item extract and return the raw table.

    Rows are landed as received, in files of bounded size. The check fails at error severity if the
    stored load has fewer than 99.9% of the source rows.
    """
    return _ingest(spark, data_dir, "raw_order_items", run)


def ingest_orders_feed(
    spark: SparkSession, data_dir: str, run: JobRun = DEFAULT_RUN
) -> DataFrame:
    """Overwrite the run date's partition with the fetched feed orders and return the raw table.

    Pages are deduplicated by keeping the first valid response, and pagination ends at the first
    page that reports no next page. Other responses are quarantined. Prices are ingested as strings
    because the feed mixes numbers and strings.
    """
    return _ingest(spark, data_dir, "raw_orders", run)


def ingest_competitor_prices(
    spark: SparkSession, data_dir: str, run: JobRun = DEFAULT_RUN
) -> DataFrame:
    """Overwrite the run date's partition with scraped competitor offers and return the raw table.

    A page's offers all come from the first strategy that finds any. Unparseable pages are
    quarantined and never fail the load. Every page is also retained for auditing.
    """
    return _ingest(spark, data_dir, "raw_competitor_prices", run)


def load_metrics(
    spark: SparkSession, data_dir: str, run: JobRun = DEFAULT_RUN
) -> DataFrame:
    """Ingest all five sources and return the read, rejected, loaded and replaced counts for each.

    ``inputs`` counts source rows, feed responses or pages. ``rows_replaced`` is the previous row
    count for the run date, and ``rows_after`` is the table's total row count after the load.
    """
    shop = ShopDataset(spark, data_dir)
    warehouse = shop.new_warehouse(RAW_TABLES)
    IngestJob(warehouse, shop.read, run).run_all(RAW_TABLES)
    return warehouse.read("load_metrics").drop("details")


def raw_append_load(
    spark: SparkSession, data_dir: str, run: JobRun = DEFAULT_RUN
) -> DataFrame:
    """Append the product extract to an unpartitioned copy of the raw products table.

    This load mode is for append-only tables: existing rows with the same date are retained.
    Rerunning with the same run ID is idempotent.
    """
    shop = ShopDataset(spark, data_dir)
    warehouse = shop.new_warehouse()
    warehouse.table("raw_products", UNPARTITIONED).overwrite(shop.read("raw_products"))
    ingest_job = IngestJob(warehouse, shop.read, run)
    ingest_job.land("raw_products")
    ingest_job.append("raw_products")
    return warehouse.read("raw_products")
