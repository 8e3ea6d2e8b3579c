"""Streaming ingestion of fetched feed responses and competitor pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.pruning import find_candidate_partitions, put_with_range
from tillhouse.reports.sites import aggregate_window_totals
from tillhouse.schemas import FEED_RESPONSE_SCHEMA
from tillhouse.session import cached, materialize
from tillhouse.sources import feed, pages
from tillhouse.steps import side_by_side
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.stream import Stream
from tillhouse.streaming.tables import merge_orders


def _build_pages_sink(warehouse: Warehouse, saved_pages: DataFrame) -> DataStreamWriter:
    """Build a sink that writes each micro-batch's offers, unparsed pages and window totals."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(pages.parse_pages(batch_df)) as parsed_df, side_by_side(
            warehouse.spark
        ) as submit:
            warehouse.table("live_page_quarantine").put(
                pages.get_unparsed_pages(parsed_df), batch_id
            )
            offers_df = pages.explode_offers(parsed_df, "page_id", "url", "fetched_at")
            submit(warehouse.table("live_offers").put, offers_df, batch_id)
            submit(
                warehouse.table("live_page_tallies").put,
                aggregate_window_totals(parsed_df),
                batch_id,
            )

    return saved_pages.writeStream.foreachBatch(process_batch)


def _build_feed_sink(warehouse: Warehouse, responses: DataFrame) -> DataStreamWriter:
    """Build the ``live_feed_orders`` sink. Responses must arrive in ascending ``response_id``."""
    return responses.writeStream.foreachBatch(
        lambda batch_df, batch_id: merge_responses(warehouse, batch_df, batch_id)
    )


def merge_responses(warehouse: Warehouse, responses: DataFrame, batch_id: int) -> None:
    """Merge one micro-batch of responses into the stored orders.

    A retried page may turn out to be the last of its pull after later pages were merged. Those
    pages are then also quarantined, and their orders are recomputed from the remaining records.
    Each stored batch tracks its min/max pull, order or response ID, so unrelated batches are pruned.
    """
    responses_table = warehouse.table("live_feed_responses")
    records_table = warehouse.table("live_feed_records")
    quarantine_table = warehouse.table("live_feed_quarantine")
    put_with_range(
        responses_table,
        feed.parse_envelopes(responses, "fetched_at", "body"),
        batch_id,
        "pull_id",
    )

    newly_rejected_df = _get_newly_rejected_responses(
        responses_table, quarantine_table, batch_id
    )
    with cached(newly_rejected_df) as rejected_df, side_by_side(
        warehouse.spark
    ) as submit:
        affected_batch_ids = set(rejected_df.agg(F.collect_set("batch_id")).first()[0])
        to_quarantine_df = feed.get_rejected_responses(
            responses_table.read(affected_batch_ids).select(*FEED_RESPONSE_SCHEMA),
            rejected_df,
        )
        submit(
            put_with_range,
            quarantine_table,
            to_quarantine_df.drop("recovered"),
            batch_id,
            "response_id",
        )
        accepted_df = feed.get_accepted_responses(
            responses_table.read([batch_id]), rejected_df
        )
        put_with_range(
            records_table,
            feed.parse_typed_records(accepted_df, "response_id"),
            batch_id,
            "order_id",
        )

    candidates_df = records_table.read([batch_id])
    retracted_ids_df = None
    if earlier_batch_ids := affected_batch_ids - {batch_id}:
        quarantined_df = quarantine_table.read([batch_id])
        retracted_df = records_table.read(earlier_batch_ids).join(
            quarantined_df, "response_id", "left_semi"
        )
        retracted_ids_df = materialize(
            retracted_df.select("order_id").distinct(), "withdrawn"
        )
        candidates_df = candidates_df.unionByName(
            _get_unquarantined_records(
                records_table, quarantine_table, retracted_ids_df
            )
        )
    updates_df = candidates_df.withColumn("ingestion_date", F.lit(None).cast("date"))
    merge_orders(warehouse.table("live_feed_orders"), updates_df, retracted_ids_df)


def _get_newly_rejected_responses(
    responses_table: Table, quarantine_table: Table, batch_id: int
) -> DataFrame:
    """Return rejected responses from this batch's pulls that no earlier batch has quarantined."""
    pull_ids_df = responses_table.read([batch_id]).select("pull_id").distinct()
    candidate_partitions = find_candidate_partitions(
        responses_table, pull_ids_df, "pull_id"
    )
    envelopes_df = lookup_join(
        responses_table.read(candidate_partitions).drop("body"),
        pull_ids_df,
        "pull_id",
        "left_semi",
    )
    rejected_df = feed.with_rejection_reason(envelopes_df).filter("reason IS NOT NULL")
    if not quarantine_table.exists():
        return rejected_df
    quarantined_ids_df = quarantine_table.read(
        candidate_partitions - {str(batch_id)}
    ).select("response_id")
    return rejected_df.join(quarantined_ids_df, "response_id", "left_anti")


def _get_unquarantined_records(
    records_table: Table, quarantine_table: Table, order_ids_df: DataFrame
) -> DataFrame:
    """Return the records for the given orders, excluding those from quarantined responses."""
    candidates_df = records_table.read(
        find_candidate_partitions(records_table, order_ids_df, "order_id")
    )
    matched_df = lookup_join(candidates_df, order_ids_df, "order_id", "left_semi")
    quarantined_df = quarantine_table.read(
        find_candidate_partitions(quarantine_table, matched_df, "response_id")
    )
    return matched_df.join(quarantined_df, "response_id", "left_anti")


PAGES_STREAM = Stream("pages", "price_pages", _build_pages_sink, order="fetched_at")
FEED_STREAM = Stream("feed", "order_feed_pages", _build_feed_sink, order="response_id")
