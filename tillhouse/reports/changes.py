"""Reports on changes to items, orders and derived metrics between loads."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import (
    MONEY_TYPE,
    line_amount,
    round_money,
    round_money_or_zero,
)
from tillhouse.functions.times import month_start
from tillhouse.models.marts import SALES_GRAIN, SALES_MEASURES
from tillhouse.models.staging import ITEMS, ORDERS
from tillhouse.operators.history import (
    build_load_calendar,
    get_load_dates,
    totals_as_of,
)
from tillhouse.operators.ranking import first_row_per_group

_ITEM_VALUE_COLUMNS = [name for name in ITEMS.columns if name != ITEMS.key]


def revenue_restatements(raw_items: DataFrame) -> DataFrame:
    """Return monthly item counts and revenue as of each load, with the revenue change between loads."""
    sales = ITEMS.staged_by_load(raw_items).withColumn(
        "sale_month", month_start("item_ts")
    )
    monthly_totals = totals_as_of(
        sales,
        "item_id",
        "sale_month",
        {"amount": line_amount()},
        get_load_dates(raw_items),
    ).select(
        "as_of_date",
        "sale_month",
        F.col("row_count").alias("items_sold"),
        round_money_or_zero("amount").alias("revenue"),
    )
    previous_revenue = F.lag("revenue").over(
        Window.partitionBy("sale_month").orderBy("as_of_date")
    )
    return monthly_totals.withColumn(
        "revenue_change", (F.col("revenue") - previous_revenue).cast(MONEY_TYPE)
    )


def late_arriving_items(raw_items: DataFrame) -> DataFrame:
    """Summarize each load's new items and late arrivals (new items sold before the previous load date)."""
    sort_order = [F.asc("ingestion_date"), *map(F.desc_nulls_last, ITEMS.tie_break)]
    first_rows = first_row_per_group(
        raw_items.filter("item_id IS NOT NULL"), ["item_id"], sort_order
    )
    new_item_totals = (
        ITEMS.typed(first_rows, "ingestion_date")
        .groupBy("ingestion_date", F.to_date("item_ts").alias("sale_date"))
        .agg(F.expr("count(*) AS items"), F.sum(line_amount()).alias("amount"))
    )
    late_filter = "FILTER (WHERE sale_date < previous_date)"
    loads = build_load_calendar(raw_items).join(
        new_item_totals, "ingestion_date", "left"
    )
    return loads.groupBy("ingestion_date", "previous_date").agg(
        F.expr("nvl(sum(items), 0) AS new_items"),
        F.expr(f"nvl(sum(items) {late_filter}, 0) AS late_items"),
        F.expr(
            f"max(datediff(previous_date, sale_date)) {late_filter} AS max_days_late"
        ),
        round_money_or_zero(F.expr(f"sum(amount) {late_filter}")).alias("late_revenue"),
    )


def item_changes(raw_items: DataFrame) -> DataFrame:
    """Derive CDC inserts, updates and deletes from consecutive full extracts of the items.

    Each row is compared with the previous and next rows for the same item. It is an insert if the
    item is absent from the previous load, and emits a delete if the item is absent from the next.
    """
    window = Window.partitionBy("item_id").orderBy("ingestion_date")
    values = F.struct(*_ITEM_VALUE_COLUMNS)
    item_snapshots = ITEMS.staged_by_load(raw_items).withColumns(
        {
            "seen_before": F.lag("ingestion_date").over(window),
            "seen_next": F.lead("ingestion_date").over(window),
            "unchanged": values.eqNullSafe(F.lag(values).over(window)),
        }
    )
    changes_expr = """
        stack(2,
              ingestion_date,
              CASE WHEN seen_before = previous_date THEN if(unchanged, NULL, 'update')
                   ELSE 'insert' END,
              next_date,
              if(next_date <=> seen_next, NULL, 'delete'))
        AS (ingestion_date, change_type)
    """
    return (
        item_snapshots.join(
            F.broadcast(build_load_calendar(raw_items)), "ingestion_date"
        )
        .selectExpr(*ITEMS.columns, changes_expr)
        .filter("change_type IS NOT NULL")
    )


def status_transitions(raw_orders: DataFrame) -> DataFrame:
    """Aggregate orders whose status changed since they last appeared, by load and transition."""
    window = Window.partitionBy("order_id").orderBy("ingestion_date")
    return (
        ORDERS.staged_by_load(raw_orders)
        .withColumn("before", F.lag(F.struct("status")).over(window))
        .filter("before IS NOT NULL AND NOT before.status <=> status")
        .withColumns(
            {"from_status": F.col("before.status"), "to_status": F.col("status")}
        )
        .groupBy("ingestion_date", "from_status", "to_status")
        .agg(
            F.expr("count(*) AS order_count"),
            round_money(F.sum(line_amount())).alias("revenue"),
        )
    )


def merge_outcomes(
    before_df: DataFrame, after_df: DataFrame, watermark: dt.date
) -> DataFrame:
    """Label each item with its outcome from merging the loads after ``watermark``."""
    values_expr = f"struct({', '.join(_ITEM_VALUE_COLUMNS)})"
    outcome_expr = f"""
        CASE WHEN ingestion_date <= DATE '{watermark}' THEN 'untouched'
             WHEN earlier IS NULL THEN 'inserted'
             WHEN earlier <=> {values_expr} THEN 'refreshed'
             ELSE 'updated' END AS outcome
    """
    previous_values = before_df.selectExpr("item_id", f"{values_expr} AS earlier")
    return after_df.join(previous_values, "item_id", "left").selectExpr(
        *after_df.columns, outcome_expr
    )


def fact_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the rows inserted, updated or deleted between two versions of the sales fact."""
    measures_expr = f"struct({', '.join(SALES_MEASURES)})"
    combined_df = old_df.selectExpr(
        *SALES_GRAIN, f"{measures_expr} AS old"
    ).unionByName(
        new_df.selectExpr(*SALES_GRAIN, f"{measures_expr} AS new"),
        allowMissingColumns=True,
    )
    return (
        combined_df.groupBy(*SALES_GRAIN)
        .agg(F.expr("max(old) AS old"), F.expr("max(new) AS new"))
        .filter("NOT old <=> new")
        .selectExpr(
            *SALES_GRAIN,
            "if(old IS NULL, 'insert', if(new IS NULL, 'delete', 'update')) AS change_type",
            "old.items_sold AS old_items_sold",
            "old.revenue AS old_revenue",
            "new.items_sold AS new_items_sold",
            "new.revenue AS new_revenue",
        )
    )
