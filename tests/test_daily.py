"""Tests for the daily pipeline: output tables, reruns, crash recovery and audit records."""

import datetime as dt
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext

from tests import brute_force
from tests.comparing import DuckDBOracle, assert_same_rows, read_rows, collect_rows
from tests.failures import losing_executors
from tests.odd_rows import create_df, write_folder
from tillhouse.jobs import ingest, runs
from tillhouse.jobs.shop import DEFAULT_RUN, ShopDataset
from tillhouse.plans.build import MODELS
from tillhouse.plans.daily import TABLES, run_daily_pipeline
from tillhouse.plans.ingest import IngestJob, land_runs, reload_from_landing
from tillhouse.schemas import RAW_TABLES
from tillhouse.storage.files import Folder
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import JobRun

RERUN = JobRun(DEFAULT_RUN.date, "second")


class SimulatedCrash(Exception):
    pass


@pytest.fixture(scope="module")
def shop(spark, odd_dir):
    return ShopDataset(spark, odd_dir)


@pytest.fixture(scope="module")
def expected(odd_dir):
    """Return the expected rows of all sixteen tables after a daily run, computed without Spark."""
    oracle = brute_force.duckdb_after_ingest(odd_dir, RAW_TABLES)
    raw_tables = {
        name: brute_force.expected_raw_table(odd_dir, name) for name in RAW_TABLES
    }
    return raw_tables | {name: oracle.stated(name) for name in MODELS}


@pytest.fixture(scope="module")
def finished(shop):
    warehouse = shop.new_warehouse(RAW_TABLES)
    run_daily_pipeline(DEFAULT_RUN, shop.read, warehouse, blocking=False)
    return warehouse


def assert_warehouse_matches(warehouse, expected):
    for name, rows in expected.items():
        assert_same_rows(warehouse.read(name).select(*rows[0]), rows)


def expected_metrics(folder):
    responses = read_rows(folder, "order_feed_pages")
    pages = read_rows(folder, "price_pages")
    unparsed_count = sum(
        brute_force.extract_first_matching_offers(page["html"])[0] is None
        for page in pages
    )
    rejected_count = len(DuckDBOracle(folder).stated("feed_rejected_responses"))
    input_counts = {
        "raw_orders": (len(responses), rejected_count),
        "raw_competitor_prices": (len(pages), unparsed_count),
    }
    metrics = []
    for table in RAW_TABLES:
        rows_loaded = len(brute_force.expected_load(folder, table))
        ingestion_dates = [row["ingestion_date"] for row in read_rows(folder, table)]
        inputs_read, inputs_rejected = input_counts.get(table, (rows_loaded, 0))
        metrics.append(
            {
                "table_name": table,
                "ingestion_date": DEFAULT_RUN.date,
                "run_id": DEFAULT_RUN.id,
                "inputs": inputs_read,
                "inputs_rejected": inputs_rejected,
                "rows_loaded": rows_loaded,
                "rows_replaced": ingestion_dates.count(DEFAULT_RUN.date),
                "rows_after": len(brute_force.expected_raw_table(folder, table)),
            }
        )
    return metrics


def test_daily_run_builds_all_tables(finished, expected):
    assert_warehouse_matches(finished, expected)


def test_daily_run_writes_quality_audit_and_quarantine_tables(finished, odd_dir):
    oracle = brute_force.duckdb_after_ingest(odd_dir, RAW_TABLES)
    checks = [
        c
        for c in oracle.stated("raw_load_checks")
        if c["ingestion_date"] == DEFAULT_RUN.date
    ]
    volume_check = next(
        check for check in checks if check["check_name"] == "items_volume"
    )
    assert_warehouse_matches(
        finished,
        {
            "load_checks": [
                *checks,
                volume_check | {"check_name": "items_floor", "passed": False},
            ],
            "model_tests": oracle.stated("model_test_report"),
            "feed_quarantine": oracle.stated("feed_rejected_responses"),
            "page_audit": read_rows(odd_dir, "price_pages"),
            "page_quarantine": [
                page
                for page in read_rows(odd_dir, "price_pages")
                if not brute_force.extract_first_matching_offers(page["html"])[1]
            ],
        },
    )


def test_daily_run_stores_rows_that_fail_model_tests(finished, odd_dir):
    negative_items = brute_force.duckdb_after_ingest(odd_dir, RAW_TABLES).stated(
        "dq_negative_items"
    )
    failures_df = finished.read("stg_order_items_failures").filter(
        "test_name = 'non_negative'"
    )
    assert_same_rows(failures_df.select(*negative_items[0]), negative_items)


def test_task_retries_do_not_double_count_rows(shop, odd_dir, expected):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    def read_with_task_failures(name):
        return shop.read(name).mapInArrow(fail_first_attempt, shop.read(name).schema)

    warehouse = shop.new_warehouse(RAW_TABLES)
    run_daily_pipeline(
        DEFAULT_RUN, read_with_task_failures, warehouse, stop_after="loading"
    )
    expected_raw = {name: expected[name] for name in RAW_TABLES}
    assert_warehouse_matches(
        warehouse, expected_raw | {"load_metrics": expected_metrics(odd_dir)}
    )


def test_daily_run_recovers_from_lost_shuffle_and_cache_data(
    spark, shop, odd_dir, expected
):
    warehouse = shop.new_warehouse(RAW_TABLES)
    with losing_executors(spark):
        run_daily_pipeline(DEFAULT_RUN, shop.read, warehouse, blocking=False)
    test_report = brute_force.duckdb_after_ingest(odd_dir, RAW_TABLES).stated(
        "model_test_report"
    )
    audit_tables = {
        "load_metrics": expected_metrics(odd_dir),
        "model_tests": test_report,
    }
    assert_warehouse_matches(warehouse, expected | audit_tables)


def test_same_day_reload_updates_all_existing_models(shop, expected):
    warehouse = shop.new_warehouse(RAW_TABLES)
    run_daily_pipeline(RERUN, shop.read, warehouse, tables=MODELS, blocking=False)
    run_daily_pipeline(DEFAULT_RUN, shop.read, warehouse, blocking=False)
    assert_warehouse_matches(warehouse, expected)


def test_incremental_run_matches_full_build_without_reading_earlier_loads(
    shop, odd_dir
):
    warehouse = shop.new_warehouse(RAW_TABLES)
    next_run = JobRun(dt.date(2025, 7, 2))
    earlier_files = [
        file for name in RAW_TABLES for file in warehouse.read(name).inputFiles()
    ]
    run_daily_pipeline(DEFAULT_RUN, shop.read, warehouse, tables=MODELS, blocking=False)
    run_daily_pipeline(next_run, shop.read, warehouse, tables=RAW_TABLES)
    for file in earlier_files:
        Path(urlparse(file).path).write_text("corrupted for the test")
    run_daily_pipeline(next_run, shop.read, warehouse, tables=MODELS, blocking=False)
    oracle = brute_force.duckdb_after_ingest(odd_dir, RAW_TABLES, next_run)
    assert_warehouse_matches(warehouse, {name: oracle.stated(name) for name in MODELS})


def test_rerun_removes_items_found_only_in_replaced_load(spark, warehouse):
    def run_and_get_staged_ids(run, item_id, **options):
        source_df = create_df(spark, "src_order_items", [{"item_id": item_id}])
        tables = ["raw_order_items", "stg_order_items"]
        run_daily_pipeline(
            run, lambda _: source_df, warehouse, tables=tables, **options
        )
        return {
            row["item_id"] for row in collect_rows(warehouse.read("stg_order_items"))
        }

    assert run_and_get_staged_ids(DEFAULT_RUN, 1) == {1}
    assert run_and_get_staged_ids(RERUN, 2) == {2}
    assert run_and_get_staged_ids(RERUN, 2, full_refresh=True) == {2}


def test_daily_run_recovers_from_crashes_before_commit(
    shop, odd_dir, expected, monkeypatch
):
    """Repeated crashes between writing data files and committing them do not affect the result."""
    warehouse = shop.new_warehouse(RAW_TABLES)
    # Pipeline branches run concurrently, so each simulated crash targets every active branch.
    crash_points = [
        ("/landing/raw_order_items/", "/raw_products/commits", "/customer_history/"),
        ("/raw_order_items/commits", "/dim_products/", "/dim_customers/"),
        ("/stg_order_items/", "/load_metrics/"),
        ("/fct_daily_sales/",),
    ]
    original_publish = Folder.publish_text

    def publish_or_crash(folder, name, text):
        if crash_points and any(subpath in folder.path for subpath in crash_points[0]):
            raise SimulatedCrash
        original_publish(folder, name, text)

    monkeypatch.setattr(Folder, "publish_text", publish_or_crash)
    while crash_points:
        with pytest.raises(SimulatedCrash):
            run_daily_pipeline(DEFAULT_RUN, shop.read, warehouse, blocking=False)
        crash_points.pop(0)
    run_daily_pipeline(DEFAULT_RUN, shop.read, warehouse, blocking=False)
    assert_warehouse_matches(
        warehouse, expected | {"load_metrics": expected_metrics(odd_dir)}
    )


def test_daily_run_job(spark, sample_dir):
    oracle = brute_force.duckdb_after_ingest(sample_dir, RAW_TABLES)
    tables = {
        name: brute_force.expected_raw_table(sample_dir, name) for name in RAW_TABLES
    }
    tables |= {name: oracle.stated(name) for name in MODELS}
    expected_summary = [
        {
            "table_name": name,
            "row_count": len(rows),
            "revenue": (
                sum(row["revenue"] or 0 for row in rows)
                if "revenue" in rows[0]
                else None
            ),
        }
        for name, rows in tables.items()
    ]
    assert_same_rows(runs.daily_run(spark, sample_dir), expected_summary)


def test_repeated_run_job(spark, odd_dir, expected):
    expected_counts = [
        {
            "table_name": name,
            "first_rows": len(rows),
            "second_rows": len(rows),
            "restamped_rows": (
                sum(r["run_id"] == DEFAULT_RUN.id for r in rows)
                if "run_id" in rows[0]
                else None
            ),
        }
        for name, rows in expected.items()
    ]
    assert_same_rows(runs.daily_run_repeated(spark, odd_dir), expected_counts)


def test_resumed_run_job(spark, odd_dir, expected):
    assert_same_rows(
        runs.daily_run_resumed(spark, odd_dir), expected["fct_daily_sales"]
    )


def test_selected_tables_job(spark, odd_dir):
    expected_price_gap = brute_force.duckdb_after_ingest(
        odd_dir, ("raw_products",)
    ).stated("mart_price_gap")
    assert_same_rows(runs.selected_tables_run(spark, odd_dir), expected_price_gap)


def test_load_metrics_job(spark, sample_dir):
    assert_same_rows(
        ingest.load_metrics(spark, sample_dir), expected_metrics(sample_dir)
    )


def test_only_selected_tables_are_written(shop, finished):
    old_versions = {name: finished.table(name).version() for name in TABLES}
    selected_tables = ["mart_price_gap", "stg_products", "dim_products"]
    run_daily_pipeline(
        RERUN, shop.read, finished, tables=selected_tables, blocking=False
    )
    assert {n for n in TABLES if finished.table(n).version() != old_versions[n]} == set(
        selected_tables
    )


def test_partial_runs_accumulate_audit_records_without_duplicates(shop, warehouse):
    for raw_table, model in [
        ("raw_products", "stg_products"),
        ("raw_customers", "stg_customers"),
    ] * 2:
        run_daily_pipeline(DEFAULT_RUN, shop.read, warehouse, tables=[raw_table, model])
    audit_tables = ("load_metrics", "load_checks", "model_tests")
    assert [warehouse.read(name).count() for name in audit_tables] == [2, 2, 6]


def test_unknown_tables_are_rejected_before_any_write(shop, warehouse, tmp_path):
    with pytest.raises(ValueError, match="no_such_table"):
        run_daily_pipeline(
            DEFAULT_RUN, shop.read, warehouse, tables=["raw_products", "no_such_table"]
        )
    assert not list(tmp_path.iterdir())


def test_empty_load_blocks_only_downstream_tables(spark, warehouse, tmp_path):
    product = {"product_id": 1, "category": "a", "list_price": "1.00"}
    sources = ShopDataset(
        spark, write_folder(tmp_path / "sources", {"src_products": [product]})
    )
    statuses = run_daily_pipeline(DEFAULT_RUN, sources.read, warehouse)
    skipped = {table for table, status in statuses.items() if status == "skipped"}
    assert [table for table, status in statuses.items() if status == "failed"] == [
        "raw_customers"
    ]
    assert skipped == {
        "stg_customers",
        "customer_history",
        "dim_customers",
        "fct_daily_sales",
    }
    assert {model for model in MODELS if not warehouse.table(model).exists()} == skipped


def test_audit_write_failure_does_not_fail_load(shop, warehouse, odd_dir, monkeypatch):
    original_put = Table.put

    def put_unless_audit(table, *args):
        if table.path.endswith("page_audit"):
            raise OSError("no space left")
        original_put(table, *args)

    monkeypatch.setattr(Table, "put", put_unless_audit)
    IngestJob(warehouse, shop.read, DEFAULT_RUN).run_all(["raw_competitor_prices"])
    expected_rows = brute_force.expected_load(odd_dir, "raw_competitor_prices")
    assert_same_rows(warehouse.read("raw_competitor_prices"), expected_rows)


def land_products(spark, warehouse, run, *product_ids):
    products_df = create_df(
        spark,
        "src_products",
        [{"product_id": product_id} for product_id in product_ids],
    )
    ingest_job = IngestJob(warehouse, lambda _: products_df, run)
    ingest_job.land("raw_products")
    return ingest_job


def test_reload_includes_only_selected_runs(spark, warehouse):
    selected_run = JobRun(DEFAULT_RUN.date, "000000000012")
    land_products(spark, warehouse, selected_run, 1, 1)
    land_products(spark, warehouse, RERUN, 2)
    reload_from_landing(
        warehouse, "raw_products", [(selected_run.date, selected_run.id)]
    )
    actual = [
        (r["product_id"], r["run_id"])
        for r in collect_rows(warehouse.read("raw_products"))
    ]
    assert actual == [(1, "000000000012")] * 2


def test_external_loads_are_landed_by_run_and_fully_reloaded(shop, warehouse, odd_dir):
    landed_runs = land_runs(warehouse, "raw_order_items", shop.read("raw_order_items"))
    land_runs(warehouse, "raw_order_items", RERUN.stamp(shop.read("src_order_items")))
    reload_from_landing(warehouse, "raw_order_items", landed_runs)
    assert_same_rows(
        warehouse.read("raw_order_items"), read_rows(odd_dir, "raw_order_items")
    )


def test_append_is_idempotent_per_run(spark, warehouse):
    for run, product_id in [
        (DEFAULT_RUN, 1),
        (DEFAULT_RUN, 1),
        (RERUN, 2),
        (DEFAULT_RUN, 1),
    ]:
        land_products(spark, warehouse, run, product_id).append("raw_products")
    assert sorted(
        r["product_id"] for r in collect_rows(warehouse.read("raw_products"))
    ) == [1, 2]
