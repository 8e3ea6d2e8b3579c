from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparing import DuckDBOracle, assert_same_rows, collect_rows
from tests.odd_rows import create_arrow_table, tables, write_database
from tillhouse.cli import main
from tillhouse.jobs.catalogue import JOBS


@pytest.fixture
def tillhouse(spark, tmp_path):
    """Return a function that runs a CLI command against the test warehouse."""
    return lambda *args: main(
        [*map(str, args), "--warehouse", str(tmp_path / "warehouse")]
    )


def test_jobs_are_listed_with_summaries(capsys):
    assert main(["jobs"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(len(line.split()) > 5 for line in lines)


def test_every_job_has_detailed_description_and_readme_entry(capsys):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for name in JOBS:
        assert main(["jobs", name]) == 0
        assert len(capsys.readouterr().out.splitlines()) > 2 and f"`{name}`" in readme


def test_unknown_tables_are_rejected(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--sources", "a", "--warehouse", "b", "--tables", "nothing"])
    assert "invalid choice" in capsys.readouterr().err


def test_import_database_run_and_report_end_to_end(
    tillhouse, odd_dir, tmp_path, capsys
):
    warehouse = str(tmp_path / "warehouse")
    output = str(tmp_path / "report")
    products = [{**tables()["src_products"][0], "product_id": 900, "list_price": "-1"}]
    database = write_database(
        tmp_path / "shop.db", tables() | {"src_products": products}
    )
    assert tillhouse("import", "--data", odd_dir) == 0

    run_args = ["--date", "2025-07-02", "--run-id", "r1", "--database", database]
    table_args = ["--tables", "raw_products", "stg_products", "dim_products"]
    assert tillhouse("run", "--sources", odd_dir, *run_args, *table_args) == 1
    statuses = dict(line.split() for line in capsys.readouterr().out.splitlines()[1:])
    assert statuses == {
        "raw_products": "ok",
        "stg_products": "failed",
        "dim_products": "skipped",
    }

    assert (
        main(["job", "dq_misread_prices", "--data", warehouse, "--output", output]) == 0
    )
    existing_keys = {
        row["key_value"] for row in DuckDBOracle(odd_dir).stated("dq_misread_prices")
    }
    assert {row["key_value"] for row in collect_rows(pq.read_table(output))} == {
        900
    } | existing_keys


def test_job_accepts_only_supported_date_options(spark, odd_dir, tmp_path):
    options = [
        "--data",
        odd_dir,
        "--date",
        "2030-01-01",
        "--output",
        str(tmp_path / "rows"),
    ]
    with pytest.raises(SystemExit, match="no run date"):
        main(["job", "stg_products", *options])
    assert main(["job", "raw_append_load", *options]) == 0
    assert (
        max(
            row["ingestion_date"] for row in collect_rows(pq.read_table(options[-1]))
        ).year
        == 2030
    )


def test_run_fails_when_item_count_is_below_expected(tillhouse, odd_dir):
    n_items = len(tables()["src_order_items"])
    options = ["--sources", odd_dir, "--tables", "raw_order_items", "--expected-items"]
    assert [
        tillhouse("run", *options, expected) for expected in (n_items, n_items + 1)
    ] == [0, 1]


def test_missing_table_exits_with_one_line_error(tillhouse):
    with pytest.raises(SystemExit, match="no table has been written"):
        tillhouse("table", "nothing")


def test_reload_rolls_back_to_earlier_run_of_same_day(
    tillhouse, odd_dir, tmp_path, capsys
):
    for run_id in ("good", "bad"):
        run_args = ["--date", "2025-07-02", "--run-id", run_id]
        assert (
            tillhouse(
                "run", "--sources", odd_dir, *run_args, "--tables", "raw_products"
            )
            == 0
        )
    assert tillhouse("reload", "raw_products", "2025-07-02/good") == 0

    query = "SELECT run_id, count(*) AS row_count FROM raw_products GROUP BY run_id"
    assert tillhouse("sql", query, "--output", tmp_path / "counts") == 0
    counts = collect_rows(pq.read_table(tmp_path / "counts"))
    assert counts == [{"run_id": "good", "row_count": len(tables()["src_products"])}]

    capsys.readouterr()
    assert tillhouse("unused") == 0
    unused_dirs = capsys.readouterr().out.splitlines()
    assert len(unused_dirs) == 2 and all(
        "/raw_products/data/" in path for path in unused_dirs
    )


def test_stream_output_table_can_be_exported(tillhouse, odd_dir, tmp_path):
    inbox = tmp_path / "inbox"
    output = tmp_path / "export"
    inbox.mkdir()
    pq.write_table(
        create_arrow_table("raw_orders", tables()["raw_orders"]),
        inbox / "orders.parquet",
    )
    assert tillhouse("stream", "null-rate", "--inbox", inbox) == 0
    assert tillhouse("table", "live_null_rate", "--output", output) == 0
    expected = DuckDBOracle(odd_dir).stated("stream_orders_null_rate")
    assert_same_rows(collect_rows(pq.read_table(output)), expected)
