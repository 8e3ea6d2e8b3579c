"""Shared job helpers: models over a data directory, a scratch warehouse and a default run."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.items import stage_items
from tillhouse.models.marts import daily_sales
from tillhouse.models.staging import CUSTOMERS, ORDERS, PRODUCTS, stage_offers
from tillhouse.plans.ingest import import_raw_tables
from tillhouse.session import new_scratch_path
from tillhouse.sources.folder import folder_reader
from tillhouse.storage.warehouse import JobRun, Warehouse

# Hardcoded rather than based on the current time, so that job output is deterministic.
DEFAULT_RUN = JobRun(dt.date(2025, 7, 1), "0a1b2c3d4e5f")


class ShopDataset:
    """Access to the tables in a data directory, with staging models as unmaterialized views."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.read = folder_reader(spark, data_dir)

    def customers(self) -> DataFrame:
        """Return staged customers, whose segments match the customer dimension."""
        return CUSTOMERS.staged(self.read("raw_customers"))

    def products(self) -> DataFrame:
        """Return staged products, which also serve as the product dimension."""
        return PRODUCTS.staged(self.read("raw_products"))

    def orders(self) -> DataFrame:
        """Return staged feed orders."""
        return ORDERS.staged(self.read("raw_orders"))

    def items(self) -> DataFrame:
        """Return staged order items."""
        return stage_items(self.read("raw_order_items"))

    def offers(self) -> DataFrame:
        """Return staged competitor prices."""
        return stage_offers(self.read("raw_competitor_prices"))

    def sales(self) -> DataFrame:
        """Return the daily sales fact."""
        return daily_sales(self.items(), self.products(), self.customers())

    def new_warehouse(self, raw_tables: Sequence[str] = ()) -> Warehouse:
        """Create a warehouse in the scratch directory, seeded with copies of ``raw_tables``."""
        warehouse = Warehouse(self.spark, new_scratch_path(self.spark, "warehouse"))
        import_raw_tables(warehouse, self.read, raw_tables)
        return warehouse
