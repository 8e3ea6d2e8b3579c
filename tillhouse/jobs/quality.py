"""Data quality checks and diagnostics for the raw layer, staging models and sales feed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.shop import DEFAULT_RUN, ShopDataset
from tillhouse.models.staging import ENTITIES, Entity
from tillhouse.operators.joins import union_all
from tillhouse.quality import findings, model_tests, profiles, spellings
from tillhouse.quality.feed import (
    check_pull_completeness,
    summarize_retries,
    profile_json_types,
)
from tillhouse.quality.load_checks import check_loads, compute_volume_drift
from tillhouse.schemas import DATABASE_EXTRACTS, RAW_TABLES
from tillhouse.sources import feed, pages
from tillhouse.steps import run_concurrently


def _profile_keyed_tables(
    spark: SparkSession,
    data_dir: str,
    profile: Callable[[Entity, DataFrame], DataFrame],
) -> DataFrame:
    shop = ShopDataset(spark, data_dir)
    return union_all(
        run_concurrently(spark, lambda e: profile(e, shop.read(e.raw_table)), ENTITIES)
    )


def raw_load_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run volume and null-rate checks for every load date and report each with its severity.

    Empty customer or product loads, or an item count below 99.9% of the source, are errors. Fewer
    than five prices, or over 30% null order keys, are warnings. A table with no load for a date is
    treated as empty.
    """
    shop = ShopDataset(spark, data_dir)
    raw_tables = {name: shop.read(name) for name in RAW_TABLES}
    results = check_loads(raw_tables, source_items=shop.read("src_order_items").count())
    return shop.new_warehouse().publish("load_check_history", results)


def load_volume_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing loads and row count drift relative to each table's previous load.

    ``verdict`` is 'missing', 'first', 'steady', or 'short' or 'surge' for a change of more than
    25%. This catches partial extracts that pass the fixed-threshold checks.
    """
    shop = ShopDataset(spark, data_dir)
    return compute_volume_drift({name: shop.read(name) for name in RAW_TABLES})


def raw_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls and blank strings in every column of every raw load.

    A spike between loads is usually the first sign that a source has changed. Blank means empty or
    whitespace-only.
    """
    shop = ShopDataset(spark, data_dir)
    return union_all(
        [profiles.profile_nulls(name, shop.read(name)) for name in RAW_TABLES]
    )


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business keys duplicated within a load and report whether their rows conflict.

    A single variant means exact duplicates. Multiple variants mean staging had to choose between
    conflicting rows, which is worth raising with the source's owner.
    """
    return _profile_keyed_tables(spark, data_dir, profiles.duplicate_keys)


def dedup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts through deduplication and count the keys resolved by a tie-breaker.

    Per load, the null-key, kept and superseded rows sum to the total. A key is contested if a
    different row was as recent as the retained one.
    """
    return _profile_keyed_tables(spark, data_dir, profiles.dedup_audit)


def typing_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the malformed dates, prices and flags that staging silently casts to null.

    For each cast column, counts the deduplicated rows whose value is missing, unparseable or
    parsed, and includes an unparseable sample to help improve the parsing rule.
    """
    return _profile_keyed_tables(spark, data_dir, profiles.typing_loss)


def dq_source_vs_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the latest load of each database table exactly matches its source.

    Compares full rows, including duplicates, to catch stale or partial loads that would pass a row
    count check.
    """
    shop = ShopDataset(spark, data_dir)

    def compare_table(table: str) -> DataFrame:
        return profiles.compare_with_source(
            table, shop.read(DATABASE_EXTRACTS[table]), shop.read(table)
        )

    return union_all(run_concurrently(spark, compare_table, DATABASE_EXTRACTS))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and products with about 1% or more of the raw items, as a cheap skew check.

    Values under 0.5% are never reported, and the error in ``approx_rows`` is at most 0.5% of the
    total row count. Only sketches are shuffled.
    """
    raw_items = ShopDataset(spark, data_dir).read("raw_order_items")
    return profiles.find_hot_keys(raw_items, ["customer_id", "product_id"])


def dq_unknown_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged orders for each status outside the accepted values.

    These rows trigger the accepted-values warning on staged orders. Null statuses pass.
    """
    orders = ShopDataset(spark, data_dir).orders()
    return model_tests.find_unaccepted_values(
        orders, "status", model_tests.ACCEPTED_STATUSES, count="order_count"
    )


def dq_shared_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tax ids registered under more than one customer id.

    These indicate duplicate registrations or placeholder values. Only each customer's current tax
    id is checked.
    """
    customers = ShopDataset(spark, data_dir).customers()
    return model_tests.find_duplicate_values(
        customers, "tax_id", count="customer_count"
    )


def dq_negative_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged items with a negative quantity or price, which block the sales fact build.

    The check runs after deduplication, so values corrected by a later load are not reported.
    """
    return model_tests.find_negative_items(ShopDataset(spark, data_dir).items())


def dq_orphan_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged items whose product or customer has never appeared in any load.

    Returns one row per foreign key violation; null ids pass. The fact table counts these items
    under its default labels, so this is only a warning.
    """
    shop = ShopDataset(spark, data_dir)
    return findings.find_orphan_items(shop.items(), shop.products(), shop.customers())


def dq_misread_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged prices where lenient parsing dropped a minus sign or a decimal comma.

    Each product or order is listed with its raw string and staged price so that it can be
    corrected at the source.
    """
    shop = ShopDataset(spark, data_dir)
    return findings.find_misparsed_prices(
        shop.read("raw_products"), shop.read("raw_orders")
    )


def dq_misread_page_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the amounts that offer extraction parses incorrectly, per competitor site.

    Amounts such as 2480.15 or 2,480.15 are parsed far too low, which lowers the mean competitor
    prices in the price gap mart.
    """
    page_texts = pages.extract_page_texts(
        ShopDataset(spark, data_dir).read("price_pages")
    )
    return spellings.find_misparsed_page_prices(page_texts)


def dq_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case and accent variants of categories and segments, which split groups in the marts.

    Each variant is listed with the most frequent spelling and the number of staged products,
    offers or customers that use each.
    """
    shop = ShopDataset(spark, data_dir)
    categories = (
        shop.products().select("category").union(shop.offers().select("category"))
    )
    return spellings.find_label_variants(
        {"category": categories, "segment": shop.customers()}
    )


def feed_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the requests, time and pages each feed pull lost to rate limits and server errors.

    ``waited_seconds`` sums the time from each page's first request to its first successful
    response; ``lost_pages`` never succeeded. Use this to tune the request rate and retry limit.
    """
    return summarize_retries(ShopDataset(spark, data_dir).read("order_feed_pages"))


def feed_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON types of each sales feed field to detect schema drift.

    Returns one row per field and type, with a count and an example. A missing key counts as
    'null', and a field with several types is flagged as ``mixed``.
    """
    responses = ShopDataset(spark, data_dir).read("order_feed_pages")
    return profile_json_types(
        feed.get_accepted_responses(responses, feed.classify_responses(responses))
    )


def feed_page_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each feed pull for completeness: pages read, gaps, and actual versus reported records.

    Ingestion accepts partial pulls. A pull is ``complete`` only if it reached its last page, has
    no missing pages, and its record count matches the last reported total.
    """
    responses = ShopDataset(spark, data_dir).read("order_feed_pages")
    return check_pull_completeness(responses, feed.classify_responses(responses))


def feed_rejected_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine feed responses that produce no rows and return them with their rejection reasons.

    ``reason`` is 'http_error', 'bad_body', 'repeat' or 'past_end'. A response is ``recovered`` if
    another response supplied the same page, so no data was lost.
    """
    shop = ShopDataset(spark, data_dir)
    responses = shop.read("order_feed_pages")
    quarantine = shop.new_warehouse().table("feed_quarantine")
    quarantine.put(
        feed.get_rejected_responses(responses, feed.classify_responses(responses)),
        DEFAULT_RUN.id,
    )
    return quarantine.read().select(
        "response_id", "pull_id", "page_no", "reason", "recovered"
    )
