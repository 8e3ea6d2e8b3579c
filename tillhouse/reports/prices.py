"""Reports comparing internal prices with competitor prices."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.offers import IN_STOCK, OUT_OF_STOCK
from tillhouse.functions.text import name_tokens
from tillhouse.models.marts import with_price_gap_pct
from tillhouse.models.staging import PRODUCTS
from tillhouse.operators.history import get_load_dates, totals_as_of
from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.operators.similarity import find_best_matches
from tillhouse.session import materialize

MIN_NAME_SIMILARITY = Fraction(7, 10)

# Limits the quantile rank error to 0.1% of the group size.
QUANTILE_ACCURACY = 1000


def price_gap_by_load(raw_products: DataFrame, offers: DataFrame) -> DataFrame:
    """Compare each load's competitor prices with the catalogue as of that date, by category."""
    measures = {
        "price_sum": F.col("list_price"),
        "prices": F.expr("int(list_price IS NOT NULL)"),
    }
    products = PRODUCTS.staged_by_load(raw_products)
    category_totals = totals_as_of(
        products, "product_id", "category", measures, get_load_dates(offers)
    )
    internal_prices = category_totals.filter("row_count > 0").selectExpr(
        "as_of_date AS ingestion_date",
        "category",
        "try_divide(double(price_sum), prices) AS internal_avg_price",
    )
    competitor_prices = (
        offers.filter("category IS NOT NULL")
        .groupBy("ingestion_date", "category")
        .agg(F.expr("avg(price) AS competitor_avg_price"), F.expr("count(*) AS offers"))
    )
    price_gaps = with_price_gap_pct(
        internal_prices.join(competitor_prices, ["ingestion_date", "category"], "full")
    )
    return price_gaps.selectExpr("* EXCEPT (offers)", "nvl(offers, 0) AS offers")


def listing_changes(offers: DataFrame) -> DataFrame:
    """Return listings whose lowest price or known stock status changed since they were last scraped."""
    stock_status_expr = f"""
        CASE WHEN any(stock_status = '{IN_STOCK}') THEN '{IN_STOCK}'
             WHEN any(stock_status = '{OUT_OF_STOCK}') THEN '{OUT_OF_STOCK}' END AS stock_status
    """
    daily_listings = (
        offers.filter("store IS NOT NULL AND product_name != ''")
        .groupBy("store", "product_name", "ingestion_date")
        .agg(F.expr("min(price) AS price"), F.expr(stock_status_expr))
    )
    window = Window.partitionBy("store", "product_name").orderBy("ingestion_date")
    lag_columns = {
        "previous_date": F.lag("ingestion_date").over(window),
        "previous_price": F.lag("price").over(window),
        "previous_stock_status": F.lag("stock_status").over(window),
    }
    return (
        daily_listings.withColumns(lag_columns)
        .filter("price != previous_price OR stock_status != previous_stock_status")
        .withColumn("price_ratio", F.try_divide("price", "previous_price"))
    )


def match_offers(
    offers: DataFrame, products: DataFrame, threshold: Fraction = MIN_NAME_SIMILARITY
) -> DataFrame:
    """Fuzzy-match each offer name to its most similar product meeting ``threshold``, with both prices."""
    offer_names = offers.groupBy(F.expr("product_name AS offer_name")).agg(
        F.expr("avg(price) AS competitor_avg_price")
    )
    query_columns = {
        "tokens": name_tokens("offer_name"),
        "query_id": F.monotonically_increasing_id(),
    }
    offer_names = materialize(offer_names.withColumns(query_columns), "offer-names")
    catalogue = products.select(
        F.expr("product_id AS match_id"), name_tokens("product_name").alias("tokens")
    )
    matches = find_best_matches(offer_names, catalogue, threshold).withColumnRenamed(
        "match_id", "product_id"
    )
    priced_matches = lookup_join(
        matches, products.select("product_id", "list_price"), "product_id"
    )
    return priced_matches.join(offer_names, "query_id").select(
        "offer_name", "product_id", "similarity", "list_price", "competitor_avg_price"
    )


def price_quantiles(
    items: DataFrame, products: DataFrame, offers: DataFrame
) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of paid, list and competitor prices by category."""
    categorized_items = lookup_join(
        items, products.select("product_id", "category"), "product_id", "inner"
    )
    sources = {
        "paid": (categorized_items, "unit_price"),
        "list": (products, "list_price"),
        "competitor": (offers, "price"),
    }
    prices = union_all(
        [
            df.selectExpr(
                f"'{source}' AS price_source",
                "category",
                f"double({price_column}) AS price",
            )
            for source, (df, price_column) in sources.items()
        ]
    )
    quantiles = F.percentile_approx("price", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (
        prices.filter("category IS NOT NULL AND price IS NOT NULL")
        .groupBy("price_source", "category")
        .agg(F.expr("count(*) AS price_count"), quantiles.alias("p"))
        .selectExpr("* EXCEPT (p)", "p[0] AS p10", "p[1] AS p50", "p[2] AS p90")
    )
