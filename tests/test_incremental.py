"""Tests for incremental item upserts, SCD Type 2 history updates and summary refreshes."""

import datetime as dt
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests import brute_force
from tests.comparing import DuckDBOracle, assert_same_rows, collect_rows
from tests.odd_rows import LOADS, create_arrow_table, create_df
from tillhouse.jobs import incremental
from tillhouse.jobs.shop import ShopDataset
from tillhouse.models.histories import CUSTOMER_HISTORY
from tillhouse.models.items import get_high_water_mark, merge_new_items, read_items
from tillhouse.operators.history import OPEN_PARTITION
from tillhouse.operators.upsert import refresh_summary
from tillhouse.storage.table import TableLayout

JUNE = [dt.date(2025, 6, day) for day in range(1, 5)]


def create_raw_items(spark, *rows):
    """Create a raw order items DataFrame from (item_id, sale date, quantity, load date) tuples."""
    columns = ("item_id", "item_ts", "quantity", "ingestion_date")
    values = [
        (item_id, day and str(day), quantity, load_date)
        for item_id, day, quantity, load_date in rows
    ]
    return create_df(
        spark, "raw_order_items", [dict(zip(columns, row)) for row in values]
    )


def read_quantities(table):
    return sorted(
        (r["item_id"], r["item_day"], r["quantity"]) for r in collect_rows(table.read())
    )


@pytest.fixture
def items(warehouse):
    return warehouse.table("stg_order_items")


def test_incremental_merges_match_full_build(spark, odd_dir, items):
    raw_df = ShopDataset(spark, odd_dir).read("raw_order_items")
    for date in LOADS:
        merge_new_items(items, raw_df.filter(f"ingestion_date <= DATE '{date}'"))
    assert_same_rows(read_items(items), DuckDBOracle(odd_dir).stated("stg_order_items"))


def test_merge_moves_items_without_rewriting_unaffected_partitions(spark, items):
    initial_rows = [
        (1, JUNE[0], 1, JUNE[0]),
        (2, JUNE[1], 1, JUNE[0]),
        (3, None, 1, JUNE[0]),
    ]
    merge_new_items(items, create_raw_items(spark, *initial_rows))
    unaffected_files = items.read([JUNE[1]]).inputFiles()
    merge_new_items(
        items,
        create_raw_items(spark, (1, JUNE[2], 5, JUNE[1]), (3, JUNE[2], 6, JUNE[1])),
    )
    assert read_quantities(items) == [(1, JUNE[2], 5), (2, JUNE[1], 1), (3, JUNE[2], 6)]
    assert items.read([JUNE[1]]).inputFiles() == unaffected_files
    assert len(items.folders()) == 2


def test_loads_up_to_high_water_mark_are_ignored_unless_reloaded(spark, items):
    merge_new_items(
        items,
        create_raw_items(spark, (1, JUNE[0], 9, JUNE[1]), (2, JUNE[0], 1, JUNE[1])),
    )
    replacement_df = create_raw_items(
        spark, (1, JUNE[0], 3, JUNE[1]), (4, JUNE[0], 1, JUNE[0])
    )
    merge_new_items(items, replacement_df)
    assert items.version() == 1
    merge_new_items(items, replacement_df, reload_from=JUNE[1])
    assert read_quantities(items) == [(1, JUNE[0], 3), (2, JUNE[0], 1)]
    merge_new_items(items, replacement_df, reload_from=JUNE[1])
    assert items.version() == 2


def test_merge_moves_items_out_of_boundary_date_partitions(spark, items):
    timestamps = [
        "0001-01-01T00:00:00+01:00",
        "1582-10-10",
        "9999-12-31T23:00:00-03:00",
    ]
    merge_new_items(
        items,
        create_raw_items(
            spark, *((n, ts, 1, JUNE[0]) for n, ts in enumerate(timestamps))
        ),
    )
    days = {row[0] for row in items.read().selectExpr("string(item_day)").collect()}
    assert days == {"0000-12-31", "1582-10-10", "+10000-01-01"}
    merge_new_items(
        items, create_raw_items(spark, *((n, JUNE[0], 2, JUNE[1]) for n in range(3)))
    )
    assert read_quantities(items) == [(n, JUNE[0], 2) for n in range(3)]


def test_high_water_mark_is_latest_load_with_valid_item(spark, items):
    merge_new_items(items, create_raw_items(spark, (None, JUNE[0], 1, JUNE[0])))
    assert get_high_water_mark(items) == dt.date(1900, 1, 1)
    merge_new_items(
        items,
        create_raw_items(spark, (1, JUNE[0], 1, JUNE[1]), (None, None, 1, JUNE[2])),
    )
    assert get_high_water_mark(items) == JUNE[1]


def test_loads_up_to_high_water_mark_are_not_scanned(spark, warehouse, items):
    raw_table = warehouse.table("raw_order_items")
    raw_table.overwrite(create_raw_items(spark, (1, JUNE[0], 1, JUNE[0])))
    merge_new_items(items, raw_table.read())
    for file in raw_table.read().inputFiles():
        Path(urlparse(file).path).write_text("corrupted for the test")
    raw_table.append(create_raw_items(spark, (2, JUNE[0], 2, JUNE[1])))
    merge_new_items(items, raw_table.read())
    assert read_quantities(items) == [(1, JUNE[0], 1), (2, JUNE[0], 2)]


def test_updating_old_item_does_not_scan_intermediate_partitions(spark, items):
    merge_new_items(
        items,
        create_raw_items(spark, *((10 * n, JUNE[n], 1, JUNE[0]) for n in range(3))),
    )
    merge_new_items(items, create_raw_items(spark, (30, JUNE[3], 1, JUNE[1])))
    for file in items.read(JUNE[1:3]).inputFiles():
        Path(urlparse(file).path).write_text("corrupted for the test")
    merge_new_items(
        items,
        create_raw_items(spark, (0, JUNE[3], 2, JUNE[2]), (31, JUNE[3], 2, JUNE[2])),
    )
    assert items.partitions() == set(map(str, JUNE[1:]))
    assert sorted(row["item_id"] for row in collect_rows(items.read(JUNE[3:]))) == [
        0,
        30,
        31,
    ]


def test_history_reload_job(spark, data_dir):
    expected = brute_force.duckdb_after_ingest(data_dir, ("raw_customers",)).stated(
        "customer_history"
    )
    assert_same_rows(
        incremental.customer_history_same_day_reload(spark, data_dir), expected
    )


def test_same_day_reload_job(spark, data_dir):
    new_load = create_arrow_table(
        "raw_order_items", brute_force.expected_load(data_dir, "raw_order_items")
    )
    existing_rows = DuckDBOracle(data_dir).stated("stg_order_items")
    reloaded_rows = DuckDBOracle(data_dir, {"raw_order_items": new_load}).stated(
        "stg_order_items"
    )
    expected = {row["item_id"]: row for row in existing_rows + reloaded_rows}
    assert_same_rows(
        incremental.items_same_day_reload(spark, data_dir), list(expected.values())
    )


def test_day_layout_job(spark, odd_dir):
    partitions = collect_rows(incremental.items_by_day_layout(spark, odd_dir))
    assert all(partition.pop("file_count") >= 1 for partition in partitions)
    assert_same_rows(partitions, DuckDBOracle(odd_dir).stated("item_days"))


@pytest.mark.parametrize(
    "layout", [TableLayout("item_day"), TableLayout()], ids=["by-day", "undivided"]
)
def test_summary_refresh_applies_pending_changes_and_drops_empty_days(
    spark, warehouse, items, layout
):
    summary = warehouse.table("summary", layout)

    def refresh():
        return refresh_summary(
            summary, items, lambda df: df.groupBy("item_day").count(), "item_day"
        )

    merge_new_items(
        items,
        create_raw_items(spark, (1, JUNE[0], 1, JUNE[0]), (2, JUNE[3], 1, JUNE[0])),
    )
    refresh()
    merge_new_items(items, create_raw_items(spark, (1, JUNE[1], 1, JUNE[1])))
    merge_new_items(items, create_raw_items(spark, (3, JUNE[1], 1, JUNE[2])))
    assert refresh() == {str(JUNE[0]), str(JUNE[1])}
    assert dict(summary.read().collect()) == {JUNE[1]: 2, JUNE[3]: 1}
    assert refresh() == set()


def test_incremental_history_does_not_rewrite_closed_versions(
    spark, odd_dir, warehouse
):
    raw_df = ShopDataset(spark, odd_dir).read("raw_customers")
    table = warehouse.table("customer_history")
    closed_files = set()
    for date in [*LOADS, max(LOADS)]:
        CUSTOMER_HISTORY.apply_loads(
            table, raw_df.filter(f"ingestion_date <= DATE '{date}'")
        )
        closed_df = table.read(table.partitions() - {OPEN_PARTITION})
        assert closed_files <= (closed_files := set(closed_df.inputFiles()))
    CUSTOMER_HISTORY.apply_loads(table, raw_df, reload_from=min(LOADS))
    assert closed_files and closed_files < set(table.read().inputFiles())
    assert_same_rows(
        CUSTOMER_HISTORY.read(table), DuckDBOracle(odd_dir).stated("customer_history")
    )


def test_history_uses_run_time_and_ignores_untracked_changes(spark, warehouse):
    snapshots = [("Recife", "1"), ("Recife ", "2"), ("Natal", "3"), ("Recife", "4")]
    rows = [
        {"customer_id": 1, "city": city, "tax_id": tax_id, "ingestion_date": date}
        for date, (city, tax_id) in zip(JUNE, snapshots)
    ]
    table = warehouse.table("customer_history")
    CUSTOMER_HISTORY.apply_loads(
        table, create_df(spark, "raw_customers", rows), dt.time(6, 30)
    )
    run_times = [dt.datetime.combine(date, dt.time(6, 30)) for date in JUNE]
    versions = {
        (v["tax_id"], v["valid_from"], v["valid_to"])
        for v in collect_rows(table.read())
    }
    assert versions == {
        ("1", run_times[0], run_times[2]),
        ("3", run_times[2], run_times[3]),
        ("4", run_times[3], None),
    }


def test_reload_corrects_versions_opened_by_replaced_load(spark, warehouse):
    def create_raw_customers(*snapshots):
        rows = [
            dict(zip(("customer_id", "city", "ingestion_date"), row))
            for row in snapshots
        ]
        return create_df(spark, "raw_customers", rows)

    initial_rows = [(1, "Recife", JUNE[0]), (2, "Recife", JUNE[0])]
    corrected_df = create_raw_customers(
        *initial_rows, (1, "Natal", JUNE[1]), (2, "Natal", JUNE[1])
    )
    table = warehouse.table("customer_history")
    CUSTOMER_HISTORY.apply_loads(
        table, create_raw_customers(*initial_rows, (1, "Ntaal", JUNE[1]))
    )
    for _ in range(2):
        CUSTOMER_HISTORY.apply_loads(table, corrected_df, reload_from=JUNE[1])
    assert_same_rows(
        CUSTOMER_HISTORY.read(table),
        collect_rows(CUSTOMER_HISTORY.of_loads(corrected_df)),
    )


def test_next_run_job(spark, data_dir):
    new_load = create_arrow_table(
        "raw_customers", brute_force.expected_load(data_dir, "raw_customers")
    )
    staged_rows = DuckDBOracle(data_dir, {"raw_customers": new_load}).stated(
        "stg_customers"
    )
    staged_by_id = {customer["customer_id"]: customer for customer in staged_rows}
    history = DuckDBOracle(data_dir).stated("customer_history")
    current_by_id = {v["customer_id"]: v for v in history if v["valid_to"] is None}
    expected = []
    for key in staged_by_id.keys() | current_by_id.keys():
        old, new = current_by_id.get(key), staged_by_id.get(key)
        tracked_columns = ("city", "customer_name", "email", "segment", "state_code")
        changed_columns = [
            name for name in tracked_columns if old and new and old[name] != new[name]
        ]
        if old and new:
            outcome = "changed" if changed_columns else "unchanged"
        else:
            outcome = "absent" if old else "new"
        opens_version = outcome in ("new", "changed")
        expected.append(
            {
                "customer_id": key,
                "outcome": outcome,
                "changed_columns": ",".join(changed_columns) or None,
                "version_count": sum(v["customer_id"] == key for v in history)
                + opens_version,
                "segment": (new if opens_version else old)["segment"],
                "tax_id": (new if opens_version else old)["tax_id"],
            }
        )
    assert_same_rows(incremental.customer_history_next_run(spark, data_dir), expected)
