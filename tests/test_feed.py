import json
from collections import Counter

import pytest

from tests import brute_force
from tests.comparing import DuckDBOracle, assert_same_rows, read_rows, collect_rows
from tests.odd_rows import create_arrow_table, create_df
from tillhouse.jobs import ingest, quality, streams
from tillhouse.quality.feed import summarize_retries
from tillhouse.schemas import FEED_RESPONSE_SCHEMA, ORDER_SCHEMA
from tillhouse.sources import feed
from tillhouse.sources.folder import folder_reader

TYPE_NAMES = {type(None): "null", str: "str", bool: "bool", list: "list", dict: "dict"}


def create_response_df(spark, body):
    response = {
        "response_id": 1,
        "pull_id": 1,
        "page_no": 1,
        "http_status": 200,
        "body": body,
    }
    return create_df(spark, "order_feed_pages", [response])


def type_name(value):
    if isinstance(value, brute_force.JsonNumber):
        return "int" if value.is_integer else "float"
    return TYPE_NAMES[type(value)]


def test_ingest_matches_reference_pagination(spark, data_dir):
    ingested_df = ingest.ingest_orders_feed(spark, data_dir)
    assert_same_rows(
        ingested_df, brute_force.expected_raw_table(data_dir, "raw_orders")
    )


def test_mixed_type_prices_preserve_source_text(spark):
    body = '{"data": [{"unit_price": 151.30}, {"unit_price": "462.99 BRL"}, {"unit_price": null}]}'
    records = collect_rows(feed.parse_typed_records(create_response_df(spark, body)))
    assert [record["unit_price"] for record in records] == [
        "151.30",
        "462.99 BRL",
        None,
    ]


def test_file_pagination_stops_at_last_page_of_each_pull(spark, tmp_path):
    page_files = {
        "a/page-2": (1, True),
        "a/page-10": (2, False),
        "a/page-11": (3, True),
    }
    for name, (order_id, has_next) in (page_files | {"b/page-12": (4, False)}).items():
        file = tmp_path / "order_feed_pages" / f"{name}.json"
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(
            json.dumps({"data": [{"order_id": order_id}], "has_next": has_next})
        )
    responses_df = folder_reader(spark, str(tmp_path))("order_feed_pages")
    orders_df = feed.parse_typed_records(
        feed.get_accepted_responses(responses_df, feed.classify_responses(responses_df))
    )
    assert responses_df.dtypes == list(FEED_RESPONSE_SCHEMA.items())
    assert sorted(order["order_id"] for order in collect_rows(orders_df)) == [1, 2, 4]


def test_duplicate_page_delivery_is_not_counted_as_retry(spark):
    statuses_by_page = {1: [200, 200], 2: [429, 500, 200, 200, 503], 3: [500]}
    requests = [
        (page, status)
        for page, statuses in statuses_by_page.items()
        for status in statuses
    ]
    responses = [
        {
            "response_id": n,
            "pull_id": 1,
            "page_no": page,
            "http_status": status,
            "body": "{}",
        }
        for n, (page, status) in enumerate(requests)
    ]
    retry_stats = summarize_retries(
        create_df(spark, "order_feed_pages", responses)
    ).first()
    assert (
        retry_stats.requests,
        retry_stats.rate_limited,
        retry_stats.server_errors,
    ) == (5, 1, 2)
    assert (
        retry_stats.retried_pages,
        retry_stats.most_attempts,
        retry_stats.lost_pages,
    ) == (1, 3, 1)


def test_duplicate_json_keys_keep_last_value(spark):
    responses_df = create_response_df(
        spark, '{"data": [], "data": [{"order_id": 1, "order_id": 2}]}'
    )
    accepted_df = feed.get_accepted_responses(
        responses_df, feed.classify_responses(responses_df)
    )
    assert [
        record["order_id"]
        for record in collect_rows(feed.parse_typed_records(accepted_df))
    ] == [2]


@pytest.mark.parametrize(
    "stray", ["null", "5", '""', "true", "[]", '[{"order_id": 8}]']
)
def test_non_object_elements_are_skipped_without_dropping_records(spark, stray):
    nested_record = '{"order_id": 2, "data": [{"order_id": 9}]}'
    body = f'{{"misfit": "x", "data": [{{"order_id": 1}}, {stray}, {nested_record}]}}'
    records = collect_rows(feed.parse_typed_records(create_response_df(spark, body)))
    assert [record["order_id"] for record in records] == [1, 2]


def test_long_strings_and_large_pages_are_not_truncated(spark):
    status = 'a"1\\' * 100_000
    body = json.dumps({"data": [{"status": status}] + [{"order_id": None}] * 50_000})
    records = collect_rows(feed.parse_typed_records(create_response_df(spark, body)))
    assert (len(records), records[0]["status"]) == (50_001, status)


def test_type_profile_counts_all_records_and_reports_source_examples(spark, data_dir):
    records = brute_force.collect_feed_records(read_rows(data_dir, "order_feed_pages"))
    expected = Counter(
        (name, type_name(r.get(name))) for r in records for name in ORDER_SCHEMA
    )
    profile = collect_rows(quality.feed_type_profile(spark, data_dir))
    assert {
        (r["field_name"], r["value_type"]): r["record_count"] for r in profile
    } == expected
    for row in profile:
        assert row["mixed"] == (
            sum(name == row["field_name"] for name, _ in expected) > 1
        )
        example = row["example"]
        if row["value_type"] not in ("str", "null"):
            example = brute_force.parse_json_object(f'{{"value": {example}}}')["value"]
        assert type_name(example) == row["value_type"]
        assert example in [record.get(row["field_name"]) for record in records]


def test_stream_matches_batch_staging_of_full_feed(spark, data_dir):
    full_load = create_arrow_table(
        "raw_orders", brute_force.expected_load(data_dir, "raw_orders")
    )
    expected = DuckDBOracle(data_dir, {"raw_orders": full_load}).stated("stg_orders")
    assert_same_rows(streams.stream_feed_orders(spark, data_dir), expected)
