"""Jobs that parse saved competitor pages and report on the results."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.shop import DEFAULT_RUN, ShopDataset
from tillhouse.reports import sites
from tillhouse.session import materialize
from tillhouse.sources import pages


def page_price_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each page's text for prices and stock keywords, regardless of layout.

    An unparseable page that contains prices needs a new strategy; one without prices is probably a
    closed shop. Scripts, styles and comments are excluded.
    """
    return pages.scan_page_prices(ShopDataset(spark, data_dir).read("price_pages"))


def extract_offers_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract offers from elements with product attributes (the first and most precise strategy).

    Name and store come from ``data-product`` and ``data-store``, price and stock from the element's
    text. Runs on all pages and retains offers without a price.
    """
    return pages.extract_offers_with_strategy(
        "attributes", ShopDataset(spark, data_dir).read("price_pages")
    )


def extract_offers_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract offers from table rows that contain a price (the second strategy).

    The first three cells map to product, store and category. Header rows are skipped because they
    have no price. Runs on all pages, regardless of what the other strategies find.
    """
    return pages.extract_offers_with_strategy(
        "tables", ShopDataset(spark, data_dir).read("price_pages")
    )


def extract_offers_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract offers from generic containers with one price and a title (the final fallback).

    This is the most permissive strategy: a wrapper and its only card can both match. Runs on all
    pages, regardless of what the other strategies find.
    """
    return pages.extract_offers_with_strategy(
        "cards", ShopDataset(spark, data_dir).read("price_pages")
    )


def page_parse_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the strategy that parsed each page, and URLs that failed to parse on every attempt.

    Unparseable pages are quarantined with their HTML.
    """
    shop = ShopDataset(spark, data_dir)
    outcomes_df = sites.with_offer_counts(pages.parse_pages(shop.read("price_pages")))
    outcomes_df = materialize(outcomes_df, "page-outcomes")
    unparsed_df = pages.get_unparsed_pages(outcomes_df).drop("priced_offers")
    shop.new_warehouse().table("page_quarantine").put(unparsed_df, DEFAULT_RUN.id)
    return sites.fetch_attempts(outcomes_df)


def site_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the parsing strategies used and offer completeness for each competitor site.

    When a site's pages fall back to a more permissive strategy or to 'none', its layout has changed
    and fields are being lost.
    """
    return sites.layout_drift(
        pages.parse_pages(ShopDataset(spark, data_dir).read("price_pages"))
    )
