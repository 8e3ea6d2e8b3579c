"""Volume and null-rate checks on stored raw loads."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import rounded_ratio
from tillhouse.operators.joins import union_all
from tillhouse.quality import ERROR, WARN

# Check thresholds.
MIN_PRICE_ROWS = 5
MIN_ITEM_SHARE = Decimal("0.999")
MAX_NULL_RATE = Decimal("0.30")

# Maximum relative change in row count between loads that is still reported as 'steady'.
MAX_VOLUME_CHANGE = Decimal("0.25")

# Check name and severity for each raw table.
CHECKS = {
    "raw_customers": ("customers_not_empty", ERROR),
    "raw_products": ("products_not_empty", ERROR),
    "raw_order_items": ("items_volume", ERROR),
    "raw_orders": ("orders_null_rate", WARN),
    "raw_competitor_prices": ("prices_min_rows", WARN),
}

CHECK_SCHEMA = """
    check_name string, severity string, row_count bigint, null_rate decimal(5,4), passed boolean
"""


def null_rate(null_keys: Column, row_count: Column) -> Column:
    """Return the null rate across two key columns to 4 decimal places, or 1 if there are no rows."""
    return F.coalesce(rounded_ratio(null_keys, row_count * 2, 4), F.lit(1)).cast(
        "decimal(5,4)"
    )


def null_rate_passes(null_keys: Column, row_count: Column) -> Column:
    """Return whether the load is non-empty and its unrounded null rate is within the threshold."""
    return (row_count > 0) & (null_keys <= row_count * F.lit(2 * MAX_NULL_RATE))


def check_load(table: str, load_df: DataFrame, source_items: int) -> Row:
    """Run a raw table's check on one load. ``source_items`` only applies to the items table."""
    counts = load_df.agg(F.expr(f"count(*) AS {table}"), _null_key_count(table))
    return counts.select(_build_check_result(table, source_items)).first()[0]


def check_item_floor(row_count: int, expected_items: int) -> dict:
    """Check an items load against the expected row count, regardless of what the source reports."""
    passed = row_count >= MIN_ITEM_SHARE * expected_items
    return dict(
        check_name="items_floor", severity=ERROR, row_count=row_count, passed=passed
    )


def check_loads(raw_tables: Mapping[str, DataFrame], source_items: int) -> DataFrame:
    """Return one check result per raw table for every ingestion date found in any of the tables.

    A table with no rows for a date is checked as an empty load. ``source_items`` is the row count
    that an items load must reach, within tolerance.
    """
    results = F.array(
        *(_build_check_result(table, source_items) for table in raw_tables)
    )
    return _row_counts_by_date(raw_tables).select("ingestion_date", F.inline(results))


def compute_volume_drift(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compare each table's row count with its previous non-empty load, for every date in any table.

    A customers load missing half its rows passes the fixed thresholds but is flagged 'short' here.
    """
    counts = _row_counts_by_date(raw_tables).unpivot(
        "ingestion_date", list(raw_tables), "table_name", "row_count"
    )
    # After aggregation, each table has one row per date.
    window = Window.partitionBy("table_name").orderBy("ingestion_date")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    previous_count = F.last(F.nullifzero("row_count"), ignorenulls=True).over(
        preceding_window
    )
    verdict_expr = f"""
        CASE WHEN row_count = 0 THEN 'missing'
             WHEN previous_rows IS NULL THEN 'first'
             WHEN row_count < previous_rows * {1 - MAX_VOLUME_CHANGE} THEN 'short'
             WHEN row_count > previous_rows * {1 + MAX_VOLUME_CHANGE} THEN 'surge'
             ELSE 'steady' END AS verdict
    """
    return counts.withColumn("previous_rows", previous_count).selectExpr(
        "table_name", "ingestion_date", "row_count", "previous_rows", verdict_expr
    )


def _row_counts_by_date(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row counts by date, with one column per table plus the orders' ``null_keys`` count."""
    table_counts = [
        df.groupBy("ingestion_date").agg(
            F.expr(f"count(*) AS {table}"), _null_key_count(table)
        )
        for table, df in raw_tables.items()
    ]
    totals = (
        F.expr(f"nvl(sum({name}), 0) AS {name}") for name in (*raw_tables, "null_keys")
    )
    return union_all(table_counts).groupBy("ingestion_date").agg(*totals)


def _null_key_count(table: str) -> Column:
    null_count_expr = "count_if(customer_id IS NULL) + count_if(product_id IS NULL)"
    return F.expr(null_count_expr if table == "raw_orders" else "0").alias("null_keys")


def _build_check_result(table: str, source_items: int) -> Column:
    check_name, severity = CHECKS[table]
    row_count = F.col(table)
    null_keys = F.col("null_keys")
    if table == "raw_orders":
        rate = null_rate(null_keys, row_count)
        passed = null_rate_passes(null_keys, row_count)
    else:
        min_rows = {
            "raw_order_items": MIN_ITEM_SHARE * source_items,
            "raw_competitor_prices": MIN_PRICE_ROWS,
        }
        rate = F.expr("CAST(NULL AS decimal(5,4))")
        passed = row_count >= min_rows.get(table, 1)
    return F.struct(
        F.expr(f"'{check_name}' AS check_name"),
        F.expr(f"'{severity}' AS severity"),
        row_count.alias("row_count"),
        rate.alias("null_rate"),
        passed.alias("passed"),
    )
