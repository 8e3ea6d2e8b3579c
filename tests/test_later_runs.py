"""Incremental runs on an existing warehouse: next-day loads, corrections and backfills."""

import datetime as dt
from pathlib import Path

import pytest

from tests import brute_force
from tests.comparing import DuckDBOracle, assert_same_rows, read_rows, collect_rows
from tests.odd_rows import SOURCES, create_arrow_table, create_df, write_folder
from tillhouse.jobs import runs
from tillhouse.models.histories import CUSTOMER_HISTORY
from tillhouse.models.items import read_items, stage_items
from tillhouse.models.marts import daily_sales
from tillhouse.operators.joins import find_unmatched_rows
from tillhouse.plans.build import MODELS
from tillhouse.plans.daily import (
    summarize_changes_since,
    run_daily_pipeline,
    get_table_versions,
)
from tillhouse.quality import model_tests
from tillhouse.schemas import RAW_TABLES
from tillhouse.storage.warehouse import JobRun

CUSTOMER_TABLES = [
    "raw_customers",
    "stg_customers",
    "customer_history",
    "dim_customers",
]


def june(day):
    return dt.date(2025, 6, day)


def expected_tables(folder, raw_tables):
    oracle = DuckDBOracle(
        folder,
        {name: create_arrow_table(name, rows) for name, rows in raw_tables.items()},
    )
    return raw_tables | {name: oracle.stated(name) for name in MODELS}


def expected_changes(before, after):
    for name, rows in after.items():
        previous_rows = set(map(str, before[name]))
        amounts = [row["revenue"] for row in rows if row.get("revenue") is not None]
        new_rows = sum(str(row) not in previous_rows for row in rows)
        yield {
            "table_name": name,
            "rows_before": len(before[name]),
            "rows_after": len(rows),
            "new_rows": None if name == "mart_price_gap" else new_rows,
            "revenue": sum(amounts) if amounts else None,
        }


def test_next_day_job(spark, data_dir, tmp_path):
    run = JobRun(dt.date(2025, 7, 2), runs.NEXT_RUN_ID)
    next_day_dir = write_folder(
        tmp_path, {name: read_rows(data_dir, f"{name}_next") for name in SOURCES}
    )
    raw_before = {
        name: brute_force.expected_raw_table(data_dir, name) for name in RAW_TABLES
    }
    loads = {
        name: brute_force.expected_load(next_day_dir, name, run) for name in RAW_TABLES
    }
    raw_after = {name: raw_before[name] + loads[name] for name in RAW_TABLES}
    foreign_keys = [
        order[key]
        for order in loads["raw_orders"]
        for key in ("customer_id", "product_id")
    ]
    check_results = dict.fromkeys(RAW_TABLES, True) | {
        "raw_order_items": False,
        "raw_orders": foreign_keys.count(None) <= 0.3 * len(foreign_keys),
    }
    expected = [
        row | {"check_passed": check_results.get(row["table_name"])}
        for row in expected_changes(
            expected_tables(data_dir, raw_before), expected_tables(data_dir, raw_after)
        )
    ]
    assert_same_rows(runs.daily_run_next_day(spark, data_dir), expected)


def test_backfill_job(spark, odd_dir):
    raw_after = {name: read_rows(odd_dir, name) for name in RAW_TABLES}
    raw_before = {
        name: [row for row in rows if row["ingestion_date"] != runs.MISSED_RUN.date]
        for name, rows in raw_after.items()
    }
    expected = expected_changes(
        expected_tables(odd_dir, raw_before), expected_tables(odd_dir, raw_after)
    )
    assert_same_rows(runs.warehouse_backfill(spark, odd_dir), list(expected))


@pytest.mark.parametrize(
    ("loads", "segments"),
    [
        (
            [
                (1, {1: "varejo", 2: "varejo"}),
                (2, {1: "x", 2: "x", 3: "x"}),
                (2, {1: "varejo"}),
            ],
            {1: "varejo", 2: "varejo"},
        ),
        (
            [
                (1, {1: "varejo", 2: "varejo"}),
                (3, {1: "revenda"}),
                (2, {1: "x", 2: "y", 9: "z"}),
            ],
            {1: "revenda", 2: "y", 9: "z"},
        ),
        ([(1, {1: "varejo"}), (2, {1: "x", 2: "x"}), (2, {})], {1: "varejo"}),
    ],
    ids=["corrected", "backfilled", "emptied"],
)
def test_history_and_dimension_stay_consistent_with_raw_loads(
    spark, warehouse, loads, segments
):
    for day, load in loads:
        rows = [
            {"customer_id": key, "segment": segment} for key, segment in load.items()
        ]
        sources = {"src_customers": create_df(spark, "src_customers", rows)}
        run_daily_pipeline(
            JobRun(june(day)),
            sources.get,
            warehouse,
            tables=CUSTOMER_TABLES,
            blocking=False,
        )
    for model in ("stg_customers", "dim_customers"):
        assert (
            dict(warehouse.read(model).select("customer_id", "segment").collect())
            == segments
        )
    rebuilt_df = CUSTOMER_HISTORY.of_loads(warehouse.read("raw_customers"))
    assert_same_rows(
        CUSTOMER_HISTORY.read(warehouse.table("customer_history")),
        collect_rows(rebuilt_df),
    )


def test_rewrites_only_partitions_with_new_rows_or_dimension_changes(spark, warehouse):
    def run_and_verify(day, **loads):
        for name in RAW_TABLES:
            rows = [row | {"ingestion_date": june(day)} for row in loads.get(name, [])]
            warehouse.table(name).append(create_df(spark, name, rows))
        run_daily_pipeline(
            JobRun(june(day)), None, warehouse, tables=MODELS, blocking=False
        )
        upstream_dfs = map(
            warehouse.read, ["stg_order_items", "dim_products", "dim_customers"]
        )
        assert_same_rows(
            warehouse.read("fct_daily_sales"), collect_rows(daily_sales(*upstream_dfs))
        )

    def make_item(n):
        return {
            "item_id": n,
            "product_id": n,
            "customer_id": n,
            "item_ts": str(june(n)),
        }

    def make_order(n):
        return {"order_id": n, "order_ts": str(june(n))}

    run_and_verify(
        10,
        raw_products=[{"product_id": n, "category": "a"} for n in (1, 2)],
        raw_order_items=[make_item(n) for n in (1, 2, 3, 4)],
        raw_orders=[make_order(1), make_order(2)],
    )
    run_and_verify(
        11,
        raw_products=[
            {"product_id": 1, "category": "a"},
            {"product_id": 2},
            {"product_id": 4},
        ],
        raw_customers=[{"customer_id": 3, "segment": "varejo"}],
        raw_order_items=[make_item(5)],
        raw_orders=[make_order(5)],
    )
    fact_table = warehouse.table("fct_daily_sales")
    orders_table = warehouse.table("stg_orders")
    assert fact_table.changed_partitions(1) == {str(june(day)) for day in (2, 3, 5)}
    assert orders_table.changed_partitions(1) == {str(june(5))}

    failures_df = model_tests.find_failing_rows(
        model_tests.get_model_tests("stg_order_items"), warehouse.read
    )
    plan = failures_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [item_id") == 2

    for commit in Path(warehouse.root).glob("*/commits/*1.json"):
        commit.unlink()
    run_and_verify(12, raw_products=[{"product_id": 1, "category": "b"}])
    assert fact_table.changed_partitions(2) == {str(june(1))}


def test_price_gap_reads_only_new_and_replaced_partitions(spark, warehouse):
    def load_and_get_avg_price(day, prices):
        rows = [
            {"category": "a", "price": price, "ingestion_date": june(day)}
            for price in prices
        ]
        table_name = "raw_competitor_prices"
        warehouse.table(table_name).replace(
            create_df(spark, table_name, rows), [june(day)]
        )
        models = [
            "stg_products",
            "dim_products",
            "stg_competitor_prices",
            "mart_price_gap",
        ]
        run_daily_pipeline(JobRun(june(day)), None, warehouse, tables=models[:-1])
        offers_table = warehouse.table("stg_competitor_prices")
        unchanged_dirs = [
            folder
            for folder in offers_table.folders()
            if not folder.endswith(str(june(day)))
        ]
        backups = {
            f: f.read_bytes()
            for folder in unchanged_dirs
            for f in Path(folder).glob("*.parquet")
        }
        for file in backups:
            # Deliberately corrupt the file so the run fails if it is read.
            file.write_bytes(b"unreadable")
        run_daily_pipeline(JobRun(june(day)), None, warehouse, tables=models[-1:])
        for file, content in backups.items():
            file.write_bytes(content)
        return warehouse.read("mart_price_gap").first().competitor_avg_price

    warehouse.table("raw_products").append(create_df(spark, "raw_products", []))
    assert [
        load_and_get_avg_price(1, [1.0, 3.0]),
        load_and_get_avg_price(2, [8.0]),
    ] == [2.0, 4.0]
    assert [load_and_get_avg_price(2, [5.0]), load_and_get_avg_price(1, [])] == [
        3.0,
        5.0,
    ]


def test_item_count_check_defaults_to_previous_load_size(spark, warehouse):
    def load_and_get_status(day, n_items, **options):
        sources = {
            "src_order_items": create_df(spark, "src_order_items", [{}] * n_items)
        }
        table = "raw_order_items"
        return run_daily_pipeline(
            JobRun(june(day)), sources.get, warehouse, tables=[table], **options
        )[table]

    assert [
        load_and_get_status(1, 1000),
        load_and_get_status(2, 0),
        load_and_get_status(2, 999),
    ] == ["ok", "failed", "ok"]
    assert [
        load_and_get_status(3, 10),
        load_and_get_status(3, 10, expected_items=10),
    ] == ["failed", "ok"]


def test_change_summary_counts_new_load_without_reading_data_columns(spark, warehouse):
    def create_load_df(day):
        return spark.range(3).selectExpr(
            "id AS payload", f"DATE '{june(day)}' AS ingestion_date"
        )

    for name in RAW_TABLES:
        warehouse.table(name).overwrite(create_load_df(1))
    for name in MODELS:
        warehouse.publish(name, create_load_df(1))
    previous_versions = get_table_versions(warehouse)
    warehouse.table("raw_orders").append(create_load_df(2))
    summary_df = summarize_changes_since(warehouse, previous_versions)
    assert "payload" not in summary_df._jdf.queryExecution().executedPlan().toString()
    counts = {row.table_name: row[1:4] for row in summary_df.collect()}
    assert (counts["raw_orders"], counts["raw_products"]) == ((3, 6, 3), (3, 3, 0))


def test_find_unmatched_rows_compares_values_and_preserves_duplicates(spark):
    shared_rows = [(None, None, None), (1, 2, float("nan"))]
    # Hashing skips nulls, so these two rows have the same hash.
    left_row = (7, None, 0.5)
    right_row = (None, 7, 0.5)
    left_df, right_df = (
        spark.createDataFrame(values, "a long, b long, c double")
        for values in (
            [*shared_rows, (1, 2, 0.0), left_row, left_row],
            [*shared_rows, (1, 2, -0.0), right_row],
        )
    )
    assert find_unmatched_rows(left_df, right_df).collect() == [left_row, left_row]


def test_replaced_load_rewrites_only_affected_partitions(spark, warehouse):
    raw_table = warehouse.table("raw_order_items")
    items_table = warehouse.table("stg_order_items")

    def load_and_get_rewritten_days(loads):
        rows = [
            {
                "item_id": item_id,
                "item_ts": str(june(sale_day)),
                "ingestion_date": june(load_day),
            }
            for load_day, sales in loads.items()
            for item_id, sale_day in sales.items()
        ]
        raw_table.replace(create_df(spark, "raw_order_items", rows), map(june, loads))
        previous_version = items_table.version()
        run_daily_pipeline(
            JobRun(june(30)),
            None,
            warehouse,
            tables=["stg_order_items"],
            blocking=False,
        )
        assert_same_rows(
            read_items(items_table), collect_rows(stage_items(raw_table.read()))
        )
        return {
            int(day[-2:]) for day in items_table.changed_partitions(previous_version)
        }

    latest_load = {1: 1, 2: 2, 3: 3}
    assert load_and_get_rewritten_days({20: {3: 5}, 21: {3: 6}, 22: latest_load}) == {
        1,
        2,
        3,
    }
    assert load_and_get_rewritten_days({22: latest_load}) == set()
    assert load_and_get_rewritten_days({22: latest_load | {2: 4}}) == {2, 4}
    assert load_and_get_rewritten_days({20: {3: 7}, 22: {1: 1, 2: 4}}) == {3, 6}
