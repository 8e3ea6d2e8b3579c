"""Jobs that build a single model directly from the raw tables, then publish and test it."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.shop import DEFAULT_RUN, ShopDataset
from tillhouse.models import marts
from tillhouse.models.histories import CUSTOMER_HISTORY, current_customers
from tillhouse.plans.build import ModelBuilder
from tillhouse.plans.validated import publish_validated_sales
from tillhouse.session import materialize


def _publish(shop: ShopDataset, model_name: str, rows: DataFrame) -> DataFrame:
    return ModelBuilder(shop.new_warehouse(), DEFAULT_RUN).publish(model_name, rows)


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each customer's latest row with cleaned text, a typed signup date and a default segment.

    Duplicates within a customer's latest load are resolved by the greatest raw signup string.
    Customers deleted from the source are retained because sales still reference them.
    """
    shop = ShopDataset(spark, data_dir)
    return _publish(shop, "stg_customers", shop.customers())


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each product's latest row with mixed-locale prices as decimals and flags as booleans.

    A price ending in a comma and two digits is parsed in Brazilian format. Unparseable prices and
    flags become null, and a null price fails the model's test.
    """
    shop = ShopDataset(spark, data_dir)
    return _publish(shop, "stg_products", shop.products())


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each feed order's latest row with a numeric price, normalized status and timestamps.

    Duplicates within an order's latest load are resolved by the greatest raw ``updated_at`` string.
    Undated orders and unknown statuses are retained; the latter raise a warning.
    """
    shop = ShopDataset(spark, data_dir)
    return _publish(shop, "stg_orders", shop.orders())


def stg_competitor_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all scraped offers that have a price, with a cleaned category.

    Offers are observations with no key, so all loads are included without deduplication. Offers
    with a null, NaN or infinite price are dropped.
    """
    shop = ShopDataset(spark, data_dir)
    return _publish(shop, "stg_competitor_prices", shop.offers())


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from each customer's current version in the history.

    ``valid_since`` is the time of the last tracked change. Tax ID and signup date aren't tracked,
    so their values are as of that time.
    """
    shop = ShopDataset(spark, data_dir)
    history_df = CUSTOMER_HISTORY.of_loads(shop.read("raw_customers"))
    return _publish(shop, "dim_customers", current_customers(history_df))


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from every product ever staged, including inactive ones.

    Products deleted from the source are retained because past sales reference them. Missing
    values remain null.
    """
    shop = ShopDataset(spark, data_dir)
    return _publish(shop, "dim_products", shop.products())


def fct_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate products, items, units and revenue by day, product category and customer segment.

    Each staged item is counted once. Unknown products and customers get default labels, and undated
    items are grouped under a null date. Revenue is summed exactly, then rounded to cents.
    """
    shop = ShopDataset(spark, data_dir)
    return _publish(shop, "fct_daily_sales", shop.sales())


def fct_sales_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table after quarantining items that would fail its blocking tests.

    Items with no timestamp, or a null or negative quantity or price, are stored with rejection
    reasons. Use this job when a few invalid rows should not block the dashboard refresh.
    """
    shop = ShopDataset(spark, data_dir)
    warehouse = shop.new_warehouse()
    items_df = materialize(shop.items(), "items")
    return publish_validated_sales(
        warehouse, items_df, shop.products(), shop.customers()
    )


def mart_order_status_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order funnel from the sales feed: orders, units and revenue by day and status.

    Orders are grouped by order date and latest status. Undated orders are excluded.
    Feed orders are unrelated to the order items, so this is a separate mart.
    """
    shop = ShopDataset(spark, data_dir)
    return _publish(shop, "mart_order_status_daily", marts.order_funnel(shop.orders()))


def mart_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the shop's mean list price with the mean competitor price for each category.

    A positive ``gap_percent`` means the shop is more expensive. Competitor prices are averaged over
    all loads. Categories present on only one side are included with a null gap.
    """
    shop = ShopDataset(spark, data_dir)
    return _publish(
        shop, "mart_price_gap", marts.compute_price_gap(shop.products(), shop.offers())
    )
