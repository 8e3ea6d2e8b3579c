"""Data marts for the sales fact, order funnel and competitor price gap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import (
    MONEY_TYPE,
    gap_percent,
    line_amount,
    round_money,
    rounded_ratio,
)
from tillhouse.models.staging import DEFAULT_SEGMENT
from tillhouse.operators.joins import lookup_join

# Fallback for items whose product is unknown or has no category.
DEFAULT_CATEGORY = "sem_categoria"

SALES_GRAIN = ("sale_date", "category", "segment")
SALES_MEASURES = (
    "distinct_products",
    "items_sold",
    "units_sold",
    "revenue",
    "revenue_per_unit",
)


def with_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Add each row's product category, falling back to ``DEFAULT_CATEGORY``."""
    categories = products.select("product_id", "category")
    return lookup_join(items, categories, "product_id").fillna(
        {"category": DEFAULT_CATEGORY}
    )


def with_segment(items: DataFrame, customers: DataFrame) -> DataFrame:
    """Add each row's customer segment, falling back to ``DEFAULT_SEGMENT``."""
    segments = customers.select("customer_id", "segment")
    return lookup_join(items, segments, "customer_id").fillna(
        {"segment": DEFAULT_SEGMENT}
    )


def aggregate_daily_sales(
    items_with_segment: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate segment-enriched items to the grain of the sales fact.

    Counting distinct products already requires a per-product aggregation. Joining categories
    after it avoids skew, since even a best-seller has only one row per day and segment.
    """
    by_product = items_with_segment.groupBy(
        F.to_date("item_ts").alias("sale_date"), "segment", "product_id"
    ).agg(
        F.expr("count(*) AS items_sold"),
        F.expr("sum(quantity) AS units_sold"),
        F.sum(line_amount()).alias("revenue"),
    )
    sum_exprs = (
        F.sum(name).alias(name) for name in ("items_sold", "units_sold", "revenue")
    )
    grouped = with_category(by_product, products).groupBy(*SALES_GRAIN)
    totals = grouped.agg(F.expr("count(product_id) AS distinct_products"), *sum_exprs)
    per_unit = rounded_ratio(F.col("revenue"), F.col("units_sold"), 2).cast(MONEY_TYPE)
    return totals.withColumns(
        {"revenue": round_money("revenue"), "revenue_per_unit": per_unit}
    )


def daily_sales(
    items: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate all items by day, category and segment; null timestamps get a null sale date."""
    return aggregate_daily_sales(with_segment(items, customers), products)


def order_funnel(orders: DataFrame) -> DataFrame:
    """Aggregate order count, units and revenue by day and status, excluding null timestamps."""
    return (
        orders.filter("order_ts IS NOT NULL")
        .groupBy(F.to_date("order_ts").alias("order_date"), "status")
        .agg(
            F.expr("count(*) AS order_count"),
            F.expr("sum(quantity) AS units"),
            round_money(F.sum(line_amount())).alias("revenue"),
        )
    )


def compute_price_gap(products: DataFrame, offers: DataFrame) -> DataFrame:
    """Compare average list and competitor prices for every category in either input."""
    return price_gap_from_totals(products, aggregate_offer_totals(offers))


def aggregate_offer_totals(offers: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Sum and count offer prices per category. Unlike averages, these measures are additive."""
    grouped = offers.filter("category IS NOT NULL").groupBy(
        "category", *extra_group_cols
    )
    return grouped.agg(
        F.expr("sum(price) AS price_sum"), F.expr("count(price) AS prices")
    )


def price_gap_from_totals(products: DataFrame, totals: DataFrame) -> DataFrame:
    """Compute the price gap from any number of ``aggregate_offer_totals`` rows per category."""
    by_category = products.filter("category IS NOT NULL").groupBy("category")
    competitor_avgs = totals.groupBy("category").agg(
        F.expr("try_divide(sum(price_sum), sum(prices)) AS competitor_avg_price")
    )
    internal_avg = F.expr(
        "double(sum(list_price)) / count(list_price) AS internal_avg_price"
    )
    return with_price_gap_pct(
        by_category.agg(internal_avg).join(competitor_avgs, "category", "full")
    )


def with_price_gap_pct(avg_prices: DataFrame) -> DataFrame:
    """Add the percentage by which the internal average price exceeds the competitor average."""
    gap = gap_percent(F.col("internal_avg_price"), F.col("competitor_avg_price"))
    return avg_prices.withColumn("gap_percent", gap)
