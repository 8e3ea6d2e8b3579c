"""Scraping quality metrics for competitor sites, based on the output of ``pages.parse_pages``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.text import url_host
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import with_row_number

MONITOR_WINDOW = "10 minutes"


def _count_offers_where(condition: str = "true") -> Column:
    return F.expr(f"bigint(size(filter(offers, offer -> {condition})))")


def with_offer_counts(parsed_pages: DataFrame) -> DataFrame:
    """Replace each page's ``offers`` array with its size and add a count of priced offers."""
    priced_count = _count_offers_where("offer.price IS NOT NULL")
    return parsed_pages.withColumns(
        {"priced_offers": priced_count, "offers": _count_offers_where()}
    )


def fetch_attempts(offer_counts: DataFrame) -> DataFrame:
    """Number each URL's fetch attempts and flag URLs for which every attempt failed to parse.

    Expects the output of ``with_offer_counts`` and scans it more than once.
    """
    fetches = offer_counts.select(
        "page_id", "url", "fetched_at", "strategy", "offers", "priced_offers"
    )
    attempts = with_row_number(fetches, "url", ["fetched_at", "page_id"], "attempt")
    alerts = attempts.groupBy("url").agg(F.expr("count(strategy) = 0 AS needs_alert"))
    return lookup_join(attempts, alerts, "url").selectExpr(
        "page_id",
        "url",
        "strategy",
        "offers",
        "priced_offers",
        "int(attempt) AS attempt",
        "needs_alert",
    )


def layout_drift(parsed_pages: DataFrame) -> DataFrame:
    """Compute page share and offer field completeness per host and parsing strategy."""
    counts = {
        "offers": _count_offers_where(),
        "with_price": _count_offers_where("offer.price IS NOT NULL"),
        "with_category": _count_offers_where("offer.category != ''"),
        "with_stock": _count_offers_where("offer.stock_status IS NOT NULL"),
    }
    strategy_totals = parsed_pages.groupBy(
        url_host("url").alias("host"), F.expr("nvl(strategy, 'none') AS strategy")
    ).agg(
        F.expr("count(*) AS page_count"),
        *(F.sum(n).alias(name) for name, n in counts.items()),
    )
    share = F.col("page_count") / F.sum("page_count").over(Window.partitionBy("host"))
    return strategy_totals.select(
        "host", "strategy", "page_count", share.alias("page_share"), *counts
    )


def aggregate_window_totals(parsed_pages: DataFrame) -> DataFrame:
    """Compute partial aggregates per time window and host that are additive across batches."""
    window_start = F.window("fetched_at", MONITOR_WINDOW).start
    price_sum_sql = (
        "aggregate(offers, double(0), (total, offer) -> total + nvl(offer.price, 0))"
    )
    return parsed_pages.groupBy(
        window_start.alias("window_start"), url_host("url").alias("host")
    ).agg(
        F.expr("count(*) AS page_count"),
        F.expr("count_if(strategy IS NULL) AS unreadable_pages"),
        F.sum(_count_offers_where()).alias("offers"),
        F.sum(_count_offers_where("offer.price IS NOT NULL")).alias("prices"),
        F.expr(f"sum({price_sum_sql}) AS price_sum"),
    )


def window_metrics(partial_totals: DataFrame) -> DataFrame:
    """Compute page, parse failure and offer counts and the mean price per time window and host."""
    return partial_totals.groupBy("window_start", "host").agg(
        *(
            F.sum(name).alias(name)
            for name in ("page_count", "unreadable_pages", "offers")
        ),
        F.expr("try_divide(sum(price_sum), sum(prices)) AS avg_price"),
    )
