"""Streaming tests for out-of-order data, duplicates and failures before a batch is committed."""

import json
import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import DuckDBOracle, assert_same_rows, read_rows, collect_rows
from tests.odd_rows import create_arrow_table
from tillhouse.jobs.shop import ShopDataset
from tillhouse.models.histories import CUSTOMER_HISTORY
from tillhouse.models.items import read_items
from tillhouse.storage.files import Folder
from tillhouse.streaming import fetches, tables


@pytest.fixture
def deliver(warehouse, tmp_path):
    """Return a function that writes rows to a new input file and runs the stream until caught up."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_and_process(stream, rows):
        if rows:
            file_index = len(list(input_dir.iterdir()))
            pq.write_table(
                create_arrow_table(stream.table, rows),
                input_dir / f"{file_index}.parquet",
            )
        stream.drain(warehouse, str(input_dir))

    return write_and_process


@pytest.fixture
def crash_once(monkeypatch):
    """Return a function that makes the next commit to the given table fail."""
    original_publish = Folder.publish_text
    tables_to_fail = []

    def publish_or_fail(folder, name, text):
        if tables_to_fail and f"/{tables_to_fail[0]}/" in folder.path:
            raise OSError(f"lost {tables_to_fail.pop()}")
        original_publish(folder, name, text)

    monkeypatch.setattr(Folder, "publish_text", publish_or_fail)
    return tables_to_fail.append


def split_into_shuffled_batches(folder, table):
    rows = read_rows(folder, table)
    random.Random(1).shuffle(rows)
    return rows[::2], rows[1::2] + rows[:20]


def make_response(response_id, page_no, has_next, *orders):
    data = [
        {"order_id": order_id, "updated_at": updated_at}
        for order_id, updated_at in orders
    ]
    body = json.dumps({"data": data, "has_next": has_next})
    metadata = {"response_id": response_id, "pull_id": 1, "page_no": page_no}
    return metadata | {"http_status": 200, "body": body}


def test_sales_stream_handles_out_of_order_rows_and_crash_before_fact_commit(
    spark, odd_dir, warehouse, deliver, crash_once
):
    shop = ShopDataset(spark, odd_dir)
    warehouse.publish("dim_products", shop.products())
    warehouse.publish("dim_customers", shop.customers())
    first_batch, second_batch = split_into_shuffled_batches(odd_dir, "raw_order_items")
    deliver(tables.SALES_STREAM, first_batch)
    crash_once("live_daily_sales")
    with pytest.raises(StreamingQueryException):
        deliver(tables.SALES_STREAM, second_batch)
    deliver(tables.SALES_STREAM, [])
    oracle = DuckDBOracle(odd_dir)
    items_table = warehouse.table("live_order_items")
    assert_same_rows(read_items(items_table), oracle.stated("stg_order_items"))
    assert_same_rows(
        warehouse.read("live_daily_sales"), oracle.stated("fct_daily_sales")
    )


def test_funnel_stream_handles_out_of_order_rows(odd_dir, warehouse, deliver):
    for rows in split_into_shuffled_batches(odd_dir, "raw_orders"):
        deliver(tables.FUNNEL_STREAM, rows)
    expected = DuckDBOracle(odd_dir).stated("mart_order_status_daily")
    assert_same_rows(warehouse.read("live_order_funnel"), expected)


def test_null_rate_stream_counts_retried_batch_once(
    odd_dir, warehouse, deliver, crash_once
):
    rows = read_rows(odd_dir, "raw_orders")
    deliver(tables.NULL_RATE_STREAM, rows[::2])
    crash_once("live_null_rate")
    with pytest.raises(StreamingQueryException):
        deliver(tables.NULL_RATE_STREAM, rows[1::2])
    deliver(tables.NULL_RATE_STREAM, [])
    expected = DuckDBOracle(odd_dir).stated("stream_orders_null_rate")
    assert_same_rows(warehouse.read("live_null_rate"), expected)


def test_long_running_stream_resumes_from_checkpoint_after_drain(
    odd_dir, warehouse, deliver, tmp_path
):
    rows = read_rows(odd_dir, "raw_orders")
    input_dir = tmp_path / "inbox"
    deliver(tables.NULL_RATE_STREAM, rows[::2])
    pq.write_table(
        create_arrow_table("raw_orders", rows[1::2]), input_dir / "rest.parquet"
    )
    query = tables.NULL_RATE_STREAM.follow(warehouse, str(input_dir), every_seconds=1)
    query.processAllAvailable()
    query.stop()
    expected = DuckDBOracle(odd_dir).stated("stream_orders_null_rate")
    assert_same_rows(warehouse.read("live_null_rate"), expected)


@pytest.mark.parametrize("deliveries", [1, 3])
def test_replay_runs_one_micro_batch_per_delivery(
    spark, sample_dir, warehouse, deliveries
):
    orders_df = ShopDataset(spark, sample_dir).read("raw_orders")
    tables.NULL_RATE_STREAM.replay(warehouse, orders_df, deliveries)
    assert warehouse.table("live_null_rate").version() == deliveries
    expected = DuckDBOracle(sample_dir).stated("stream_orders_null_rate")
    assert_same_rows(warehouse.read("live_null_rate"), expected)


def test_history_stream_ignores_duplicate_loads(odd_dir, warehouse, deliver):
    for _ in range(2):
        deliver(tables.HISTORY_STREAM, read_rows(odd_dir, "raw_customers"))
    history_df = CUSTOMER_HISTORY.read(warehouse.table("live_customer_history"))
    assert_same_rows(history_df, DuckDBOracle(odd_dir).stated("customer_history"))


def test_history_stream_merges_partial_loads_from_backlog_of_old_files(
    odd_dir, warehouse, tmp_path
):
    input_dir, (first_batch, second_batch) = (
        tmp_path / "inbox",
        split_into_shuffled_batches(odd_dir, "raw_customers"),
    )
    input_dir.mkdir()
    for file_index, rows in enumerate(
        [first_batch, second_batch[::2], second_batch[1::2]]
    ):
        pq.write_table(
            create_arrow_table("raw_customers", rows),
            input_dir / f"{file_index}.parquet",
        )
        if file_index:
            os.utime(input_dir / f"{file_index}.parquet", (10**9, 10**9))
        else:
            tables.HISTORY_STREAM.drain(warehouse, str(input_dir))
    tables.HISTORY_STREAM.drain(warehouse, str(input_dir), batch_files=1)
    assert warehouse.table("live_raw_customers").version() == 3
    history_df = CUSTOMER_HISTORY.read(warehouse.table("live_customer_history"))
    assert_same_rows(history_df, DuckDBOracle(odd_dir).stated("customer_history"))


def test_pages_stream_counts_retried_batch_once(
    odd_dir, warehouse, deliver, crash_once
):
    pages = read_rows(odd_dir, "price_pages")
    crash_once("live_offers")
    with pytest.raises(StreamingQueryException):
        deliver(fetches.PAGES_STREAM, pages)
    deliver(fetches.PAGES_STREAM, [])
    page_stats = collect_rows(warehouse.read("live_page_tallies"))
    assert sum(row["page_count"] for row in page_stats) == len(pages)
    assert (
        sum(row["offers"] for row in page_stats)
        == warehouse.read("live_offers").count()
    )
    quarantined_count = warehouse.read("live_page_quarantine").count()
    assert sum(row["unreadable_pages"] for row in page_stats) == quarantined_count


def test_late_final_page_retracts_subsequent_pages(warehouse, deliver, crash_once):
    early_responses = [
        make_response(1, 1, True, (10, "2025-06-01")),
        make_response(2, 3, True, (10, "2025-06-09"), (30, "2025-06-09")),
    ]
    late_responses = [make_response(3, 2, False, (20, "2025-06-02"))]
    deliver(fetches.FEED_STREAM, early_responses)
    assert warehouse.read("live_feed_orders").count() == 2
    crash_once("live_feed_orders")
    with pytest.raises(StreamingQueryException):
        deliver(fetches.FEED_STREAM, late_responses)
    deliver(fetches.FEED_STREAM, [])
    orders = collect_rows(warehouse.read("live_feed_orders"))
    quarantined = collect_rows(warehouse.read("live_feed_quarantine"))
    assert {order["order_id"]: order["updated_at"].day for order in orders} == {
        10: 1,
        20: 2,
    }
    assert [(row["reason"], row["body"]) for row in quarantined] == [
        ("past_end", early_responses[1]["body"])
    ]


def test_feed_stream_skips_files_from_unrelated_batches(warehouse, deliver):
    unrelated_responses = [
        make_response(n, 1, False, (20, "2025-06-01")) | {"pull_id": 5} for n in (3, 4)
    ]
    early_responses = [
        make_response(1, 1, True, (10, "2025-06-01")),
        make_response(2, 3, True, (10, "2025-06-09")),
    ]
    deliver(fetches.FEED_STREAM, early_responses)
    deliver(fetches.FEED_STREAM, unrelated_responses)
    files = list(Path(warehouse.root).glob("*/data/*/batch_id=1/*.parquet"))
    assert len({file.parents[3] for file in files}) == 3
    for file in files:
        file.write_text("corrupted for the test")
    late_responses = [
        make_response(5, 2, False),
        make_response(6, 1, False, (30, "2025-06-03")) | {"pull_id": 9},
    ]
    deliver(fetches.FEED_STREAM, late_responses)
    orders = collect_rows(warehouse.read("live_feed_orders"))
    assert {order["order_id"]: order["updated_at"].day for order in orders} == {
        10: 1,
        20: 1,
        30: 3,
    }
