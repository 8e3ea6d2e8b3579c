"""Sales reports that cannot be derived from the daily fact table alone."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import line_amount, round_money, round_money_or_zero
from tillhouse.functions.times import month_start
from tillhouse.models.marts import (
    DEFAULT_CATEGORY,
    aggregate_daily_sales,
    with_category,
    with_segment,
)
from tillhouse.models.staging import ITEMS, DEFAULT_SEGMENT
from tillhouse.operators.joins import lookup_join, as_of_join, union_all
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.quality.findings import with_foreign_key_flags

TRAILING_DAYS = 7
TOP_PRODUCTS = 10

# 2^14 registers: about 16 KB at most, and a standard error below 1%.
SKETCH_LG_REGISTERS = 14


def _dated_items_with_month(items: DataFrame) -> DataFrame:
    return items.filter("item_ts IS NOT NULL").withColumn(
        "sale_month", month_start("item_ts")
    )


def daily_kpis(sales: DataFrame, funnel: DataFrame) -> DataFrame:
    """Compute daily sales and order funnel KPIs, including trailing 7-day revenue.

    The inputs are combined by date only, as the feed's order IDs are unrelated to the items'.
    """
    # Explode each day into the trailing windows that contain it to avoid a global sort.
    trailing_sales = (
        sales.filter("sale_date IS NOT NULL")
        .selectExpr("*", f"explode(sequence(0, {TRAILING_DAYS - 1})) AS days_later")
        .selectExpr(
            "sale_date + days_later AS report_date",
            "days_later",
            "items_sold",
            "revenue",
        )
    )
    orders = funnel.selectExpr(
        "order_date AS report_date", "0 AS days_later", "status", "order_count"
    )

    def count_orders_where(condition: str) -> str:
        return f"nvl(sum(order_count) FILTER (WHERE {condition}), 0)"

    lost_orders_sql = count_orders_where("status IN ('cancelado', 'reembolsado')")
    by_date = union_all([trailing_sales, orders]).groupBy("report_date")
    return (
        by_date.agg(
            F.expr(
                "nvl(sum(items_sold) FILTER (WHERE days_later = 0), 0) AS items_sold"
            ),
            round_money_or_zero(
                F.expr("sum(revenue) FILTER (WHERE days_later = 0)")
            ).alias("revenue"),
            round_money_or_zero(F.sum("revenue")).alias("revenue_7d"),
            F.expr("nvl(sum(order_count), 0) AS feed_orders"),
            F.expr(count_orders_where("status = 'pago'")).alias("paid_orders"),
            F.expr(f"try_divide({lost_orders_sql}, sum(order_count)) AS lost_share"),
            F.expr("min(days_later) = 0 AS has_data"),
        )
        .filter("has_data")
        .drop("has_data")
    )


def monthly_rollup(
    items: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Roll up sales by month, category and segment, with subtotals and exact distinct counts.

    A plain rollup with two distinct counts would expand every item into twelve rows. Instead, each
    item yields one row per ID type. Sorting an ID's groups gives the shallowest rollup level at
    which each row is its first occurrence, and only those counts are expanded to every level.
    """
    dimensions = ["sale_month", "category", "segment"]
    enriched = with_segment(
        with_category(_dated_items_with_month(items), products), customers
    )
    unpivoted_ids = enriched.select(
        *dimensions,
        line_amount().alias("amount"),
        F.expr("stack(2, true, product_id, false, customer_id) AS (is_product, id)"),
    )
    totals_by_id = unpivoted_ids.groupBy(*dimensions, "is_product", "id").agg(
        F.expr("count_if(is_product) AS items"),
        F.expr("sum(amount) FILTER (WHERE is_product) AS amount"),
    )
    # Each ID now has one row per group, regardless of how many items it has.
    id_window = Window.partitionBy("is_product", "id").orderBy(*dimensions)
    first_seen_depth = F.when(F.lag(dimensions[0]).over(id_window).isNull(), 0)
    for depth, dim in enumerate(dimensions, 1):
        first_seen_depth = first_seen_depth.when(
            F.lag(dim).over(id_window) != F.col(dim), depth
        )
    partial_totals = (
        totals_by_id.withColumn("new_from", first_seen_depth)
        .groupBy(*dimensions, "is_product", "new_from")
        .agg(
            F.expr("sum(items) AS items"),
            F.expr("sum(amount) AS amount"),
            F.expr("count(id) AS ids"),
        )
    )
    grains = F.expr(
        "posexplode(array('total', 'month', 'category', 'segment')) AS (depth, grain)"
    )
    group_cols = [
        F.expr(f"if(depth >= {depth}, {dim}, NULL) AS {dim}")
        for depth, dim in enumerate(dimensions, 1)
    ]
    return (
        partial_totals.select("*", grains)
        .groupBy("grain", *group_cols)
        .agg(
            F.expr("sum(items) AS items_sold"),
            F.expr(
                "sum(if(is_product AND depth >= new_from, ids, 0)) AS distinct_products"
            ),
            F.expr(
                "sum(if(NOT is_product AND depth >= new_from, ids, 0)) AS distinct_customers"
            ),
            round_money(F.sum("amount")).alias("revenue"),
        )
    )


def sales_by_segment_as_of(
    items: DataFrame, products: DataFrame, customer_history: DataFrame
) -> DataFrame:
    """Build the daily sales fact using each customer's segment as of the time of sale."""
    segments = customer_history.select(
        "customer_id", "segment", "valid_from", "valid_to"
    )
    enriched = as_of_join(items, segments, "customer_id", "item_ts")
    return aggregate_daily_sales(
        enriched.fillna({"segment": DEFAULT_SEGMENT}), products
    )


def top_products(
    items: DataFrame, products: DataFrame, n: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the top ``n`` products by revenue per month and category; ties go to the lower ID."""
    product_sales = (
        _dated_items_with_month(items)
        .dropna(subset=["product_id", "quantity", "unit_price"])
        .groupBy("sale_month", "product_id")
        .agg(
            F.expr("sum(quantity) AS units_sold"), F.sum(line_amount()).alias("revenue")
        )
    )
    enriched = lookup_join(
        product_sales,
        products.select("product_id", "product_name", "category"),
        "product_id",
    )
    group_cols = ["sale_month", "category"]
    order_cols = [F.desc("revenue"), F.asc("product_id")]
    ranked = top_n_per_group(
        enriched.fillna({"category": DEFAULT_CATEGORY}),
        group_cols,
        order_cols,
        n,
        "revenue_rank",
    )
    revenue = round_money("revenue").alias("revenue")
    return ranked.select(
        *group_cols, "revenue_rank", "product_id", "product_name", "units_sold", revenue
    )


def discounts(items: DataFrame, product_history: DataFrame) -> DataFrame:
    """Compare paid prices with list prices as of the time of sale, by month and category."""
    sales = _dated_items_with_month(items).filter("quantity > 0 AND unit_price >= 0")
    enriched = as_of_join(sales, product_history, "product_id", "item_ts").filter(
        "list_price != 0"
    )
    paid_revenue = F.sum(line_amount())
    list_revenue = F.expr("sum(quantity * list_price)")
    return (
        enriched.fillna({"category": DEFAULT_CATEGORY})
        .groupBy("sale_month", "category")
        .agg(
            F.expr("count(*) AS items_sold"),
            F.expr("count_if(unit_price < list_price) AS discounted_items"),
            round_money(paid_revenue).alias("paid_revenue"),
            round_money(list_revenue).alias("list_revenue"),
            (paid_revenue.cast("double") / list_revenue.cast("double")).alias(
                "paid_share"
            ),
        )
    )


def reconciliation(
    raw_items: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Reconcile raw items to the fact table, totalling rows, units and revenue by outcome.

    Superseded totals are derived by subtraction: every row with a key is counted as superseded,
    then each row that survives deduplication is subtracted and added to its own bucket.
    """
    bucket_sql = """
        CASE WHEN item_ts IS NULL THEN 'undated'
             WHEN quantity IS NULL OR unit_price IS NULL THEN 'unpriced'
             WHEN NOT known_product THEN 'unknown_product'
             WHEN NOT known_customer THEN 'unknown_customer'
             ELSE 'clean' END
    """
    measures = ("quantity", line_amount().alias("amount"))
    raw_entries = ITEMS.typed(raw_items).select(
        *measures,
        F.expr("if(item_id IS NULL, 'no_key', 'superseded') AS bucket"),
        F.expr("1 AS sign"),
    )
    adjustments = with_foreign_key_flags(
        ITEMS.staged(raw_items), products, customers
    ).select(
        *measures,
        F.expr(f"stack(2, 'superseded', -1, {bucket_sql}, 1) AS (bucket, sign)"),
    )

    def build_net_sum(column: str) -> str:
        return f"if(sum(sign) FILTER (WHERE {column} IS NOT NULL) > 0, sum(sign * {column}), NULL)"

    by_bucket = raw_entries.unionByName(adjustments).groupBy("bucket")
    return by_bucket.agg(
        F.expr("sum(sign) AS row_count"),
        F.expr(build_net_sum("quantity")).alias("units"),
        round_money(F.expr(build_net_sum("amount"))).alias("revenue"),
    ).filter("row_count > 0")


def daily_reach_sketches(items: DataFrame, products: DataFrame) -> DataFrame:
    """Count items and build product and customer HyperLogLog sketches per day and category."""
    by_date_and_category = with_category(
        items.filter("item_ts IS NOT NULL"), products
    ).groupBy(F.to_date("item_ts").alias("sale_date"), "category")
    return by_date_and_category.agg(
        F.expr("count(*) AS items_sold"),
        F.hll_sketch_agg("product_id", SKETCH_LG_REGISTERS).alias("products"),
        F.hll_sketch_agg("customer_id", SKETCH_LG_REGISTERS).alias("customers"),
    )


def monthly_reach(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct products and customers per month and category."""
    return sketches.groupBy(
        month_start("sale_date").alias("sale_month"), "category"
    ).agg(
        F.expr("sum(items_sold) AS items_sold"),
        F.expr("hll_sketch_estimate(hll_union_agg(products)) AS approx_products"),
        F.expr("hll_sketch_estimate(hll_union_agg(customers)) AS approx_customers"),
    )
