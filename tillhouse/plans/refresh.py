"""Refresh the marts incrementally, recomputing only the days that may have changed."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.models.marts import (
    DEFAULT_CATEGORY,
    daily_sales,
    aggregate_offer_totals,
    order_funnel,
    price_gap_from_totals,
)
from tillhouse.models.staging import DEFAULT_SEGMENT
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.upsert import refresh_summary
from tillhouse.session import materialize
from tillhouse.storage.table import Table, format_partition_column
from tillhouse.storage.warehouse import Warehouse

# Sales fact dimensions, mapped to (join key, attribute, default value for unmatched keys).
_DIMENSION_ATTRIBUTES = {
    "dim_products": ("product_id", "category", DEFAULT_CATEGORY),
    "dim_customers": ("customer_id", "segment", DEFAULT_SEGMENT),
}


def _refresh_sales(warehouse: Warehouse, start_over: bool) -> None:
    """Recompute the days affected by changes to items, product categories or customer segments."""
    fact = warehouse.table("fct_daily_sales")
    items = warehouse.table("stg_order_items")
    dim_versions = {
        name: warehouse.table(name).version() for name in _DIMENSION_ATTRIBUTES
    }
    products, customers = (
        warehouse.table(name).read(version=dim_versions[name])
        for name in _DIMENSION_ATTRIBUTES
    )
    summarize = partial(daily_sales, products=products, customers=customers)
    stale_days = None if start_over else _find_restated_days(warehouse, fact, items)
    refresh_summary(
        fact, items, summarize, "sale_date", stale_days, labelled_by=dim_versions
    )


def _find_restated_days(
    warehouse: Warehouse, fact: Table, items: Table
) -> set[str] | None:
    """Return the days affected only by dimension changes, or None if they cannot be determined."""
    last_dim_versions = fact.notes().get("labelled_by")
    last_items_version = fact.notes().get("detail_version", 0)
    if not last_dim_versions or not items.remembers(last_items_version):
        return None
    if not all(
        warehouse.table(name).can_read(version)
        for name, version in last_dim_versions.items()
    ):
        return None
    changed_dims = [
        name
        for name, version in last_dim_versions.items()
        if version != warehouse.table(name).version()
    ]
    if not changed_dims:
        return set()
    items_df = items.read(
        items.partitions() - items.changed_partitions(last_items_version)
    )
    for name in changed_dims:
        changed_keys = _find_changed_dimension_keys(
            warehouse.table(name), last_dim_versions[name], *_DIMENSION_ATTRIBUTES[name]
        )
        items_df = lookup_join(
            items_df, changed_keys.withColumn(name, F.lit(True)), changed_keys.columns
        )
    distinct_days = F.collect_set(format_partition_column("item_day"))
    return set(items_df.filter(" OR ".join(changed_dims)).agg(distinct_days).first()[0])


def _find_changed_dimension_keys(
    dimension: Table, last_version: int, key: str, attribute: str, default: str
) -> DataFrame:
    previous_df = dimension.read(version=last_version).selectExpr(
        key, f"{attribute} AS before"
    )
    joined_df = (
        dimension.read()
        .select(key, attribute)
        .join(previous_df, key, "full")
        .fillna(default)
    )
    # Materialize to get size statistics, so a small key set can be broadcast to avoid a shuffle.
    return materialize(
        joined_df.filter(f"{attribute} != before").select(key), "relabelled"
    )


def _refresh_funnel(warehouse: Warehouse, start_over: bool) -> None:
    funnel = warehouse.table("mart_order_status_daily")
    orders = warehouse.table("stg_orders")
    refresh_summary(
        funnel, orders, order_funnel, "order_date", None if start_over else ()
    )


def _refresh_price_gap(warehouse: Warehouse, start_over: bool) -> None:
    """Refresh the price gap from per-load offer totals, so only new or replaced loads are read."""
    totals = warehouse.table("price_gap_totals")
    offers = warehouse.table("stg_competitor_prices")

    def aggregate_by_load(df: DataFrame) -> DataFrame:
        return aggregate_offer_totals(df, "ingestion_date")

    refresh_summary(
        totals, offers, aggregate_by_load, "ingestion_date", None if start_over else ()
    )
    price_gap_df = price_gap_from_totals(warehouse.read("dim_products"), totals.read())
    warehouse.table("mart_price_gap").overwrite(price_gap_df)


# Marts maintained incrementally by day, mapped to their refresh functions.
INCREMENTAL_MARTS = {
    "fct_daily_sales": _refresh_sales,
    "mart_order_status_daily": _refresh_funnel,
    "mart_price_gap": _refresh_price_gap,
}
