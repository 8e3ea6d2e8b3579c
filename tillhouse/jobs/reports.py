"""Reporting and prediction jobs for warehouse users."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.shop import ShopDataset
from tillhouse.learning import forecast, labels
from tillhouse.models.histories import PRODUCT_HISTORY, SEGMENT_HISTORY
from tillhouse.models.marts import order_funnel
from tillhouse.reports import changes, customers, prices, sales

DEFAULT_TRAINING_DAYS = (dt.date(2025, 1, 1), dt.date(2025, 6, 16))


def dashboard_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sales and feed order KPIs for the dashboard, with a trailing 7-day window.

    Returns a row for every date in either source. ``lost_share`` is the share of feed orders that
    were cancelled or refunded.
    """
    shop = ShopDataset(spark, data_dir)
    return sales.daily_kpis(shop.sales(), order_funnel(shop.orders()))


def sales_rollup_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly sales with subtotals and distinct counts, which are not additive over days.

    ``grain`` is the aggregation level: 'segment', 'category', 'month' or 'total'. Every level is
    exact and rounded only once. Undated items are excluded.
    """
    shop = ShopDataset(spark, data_dir)
    return sales.monthly_rollup(shop.items(), shop.products(), shop.customers())


def fct_sales_segment_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily sales fact using each customer's segment as of the time of sale.

    Unlike in the standard fact, a segment change does not restate past days. Sales that predate a
    customer's history use the first version, and undated sales use the current one.
    """
    shop = ShopDataset(spark, data_dir)
    history = SEGMENT_HISTORY.of_loads(shop.read("raw_customers"))
    return sales.sales_by_segment_as_of(shop.items(), shop.products(), history)


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each month and category.

    Only items with a timestamp, product, quantity and price count. Ties go to the lower product id.
    """
    shop = ShopDataset(spark, data_dir)
    return sales.top_products(shop.items(), shop.products())


def list_price_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare paid prices with list prices as of the time of sale, by month and category.

    Excludes returns, unpriced items and products without a list price. A ``paid_share`` below 1
    indicates a discount, and above 1 a surcharge.
    """
    shop = ShopDataset(spark, data_dir)
    return sales.discounts(
        shop.items(), PRODUCT_HISTORY.of_loads(shop.read("raw_products"))
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw items with the sales fact, showing rows dropped or given default labels.

    Each raw row falls in exactly one bucket, and all but 'no_key' and 'superseded' are included in
    the fact. This explains differences between the dashboard and the source.
    """
    shop = ShopDataset(spark, data_dir)
    return sales.reconciliation(
        shop.read("raw_order_items"), shop.products(), shop.customers()
    )


def approx_sales_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct products and customers per month and category from daily sketches.

    The sketches are persisted and can be merged over any period without rescanning the items.
    Their standard error is below 1%.
    """
    shop = ShopDataset(spark, data_dir)
    sketches = sales.daily_reach_sketches(shop.items(), shop.products())
    return sales.monthly_reach(
        shop.new_warehouse().publish("daily_reach_sketches", sketches)
    )


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue as of each load, showing restatements caused by corrections.

    A corrected item is removed from its previous month from that load on. ``revenue_change`` shows
    how long revenue keeps changing after month end.
    """
    return changes.revenue_restatements(
        ShopDataset(spark, data_dir).read("raw_order_items")
    )


def late_items_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving items per load: those first seen after their sale date was reported.

    An item is late if it was sold before the previous load date. The maximum delay gives the
    lookback window that a refresh needs.
    """
    return changes.late_arriving_items(
        ShopDataset(spark, data_dir).read("raw_order_items")
    )


def item_change_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a CDC feed of item inserts, updates and deletes from consecutive full extracts.

    Downstream systems can track items without reading full extracts. A delete carries the old
    values and may also mean that the item aged out of the source.
    """
    return changes.item_changes(ShopDataset(spark, data_dir).read("raw_order_items"))


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order status transitions per load, such as pending to paid.

    The funnel shows only current statuses. Here each order is compared with the previous load that
    contained it, and null is treated as a distinct status.
    """
    return changes.status_transitions(ShopDataset(spark, data_dir).read("raw_orders"))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers that moved between segments in each run.

    ``returning_customers`` counts those previously in the new segment, which helps distinguish
    real migrations from flapping values.
    """
    history = SEGMENT_HISTORY.of_loads(
        ShopDataset(spark, data_dir).read("raw_customers")
    )
    return customers.segment_migration(history)


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer identities as connected components over shared tax ids and emails.

    Each cluster is identified by its lowest customer id. Placeholder values also link customers,
    so a very large cluster usually indicates one.
    """
    return customers.identity_clusters(ShopDataset(spark, data_dir).customers())


def price_gap_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the category price gap per load date, using the catalogue as of that date.

    The mart averages all loads. Here each date uses only its own offers, and later loads never
    change earlier rows.
    """
    shop = ShopDataset(spark, data_dir)
    return prices.price_gap_by_load(shop.read("raw_products"), shop.offers())


def competitor_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find competitor listings whose price or stock status changed since the previous scrape.

    Listings are keyed by store and exact name. Within a load, a listing takes its lowest price and
    is in stock if any of its rows is.
    """
    return prices.listing_changes(ShopDataset(spark, data_dir).offers())


def competitor_product_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match scraped names to catalogue products for product-level price comparison.

    A match requires at least 70% token overlap, ignoring case, accents and word order. No
    qualifying match is missed; ties go to the lower product id.
    """
    shop = ShopDataset(spark, data_dir)
    return prices.match_offers(shop.offers(), shop.products())


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate paid, list and competitor price quantiles, which resist outliers better than means.

    Returns the exact count and the 10th, 50th and 90th percentiles per category and price source,
    with a relative rank error of at most 0.001.
    """
    shop = ShopDataset(spark, data_dir)
    return prices.price_quantiles(shop.items(), shop.products(), shop.offers())


def learn_offer_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every scraped name, to recover offers dropped from the price gap.

    Name tokens are the only features. Names marked ``held_out`` are excluded from training, so
    their known categories can be used to measure accuracy.
    """
    return labels.predict_offer_categories(
        ShopDataset(spark, data_dir).read("raw_competitor_prices")
    )


def learn_customer_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a segment for every customer with purchases, to impute missing segments.

    Purchase quantities are the only features. Customers marked ``held_out`` are excluded from
    training, so their known segments can be used to measure accuracy.
    """
    shop = ShopDataset(spark, data_dir)
    return labels.predict_customer_segments(shop.customers(), shop.items())


def forecast_category_units(
    spark: SparkSession,
    data_dir: str,
    training: tuple[dt.date, dt.date] = DEFAULT_TRAINING_DAYS,
) -> DataFrame:
    """Return forecast and actual units per category for the two weeks after the training period.

    ``naive_units`` is a seasonal naive baseline that repeats the last training week. Sales after
    the training period do not leak into the forecast.
    """
    shop = ShopDataset(spark, data_dir)
    return forecast.forecast_units(shop.items(), shop.products(), *training)
