"""Tests for transactional database extraction, using embedded SQLite and Derby (no server)."""

import sqlite3
from contextlib import closing

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows
from tests.odd_rows import create_df, tables, write_database
from tillhouse.schemas import DATABASE_TABLES
from tillhouse.sources.jdbc import jdbc_reader
from tillhouse.sources.sqlite import sqlite_snapshot


@pytest.fixture
def database(tmp_path):
    return write_database(tmp_path / "shop.db", tables())


def execute(database, statement):
    with closing(sqlite3.connect(database, timeout=0.1)) as connection, connection:
        connection.execute(statement)


def assert_complete_parallel_extract(extracted_df, expected):
    rows = collect_rows(extracted_df.withColumn("task", F.spark_partition_id()))
    assert len({row.pop("task") for row in rows}) > 2
    assert_same_rows(rows, expected)


@pytest.mark.parametrize("extract", DATABASE_TABLES)
def test_sqlite_reads_every_row_exactly_once(spark, database, extract):
    with sqlite_snapshot(spark, database, batch_rows=4) as read:
        assert_complete_parallel_extract(read(extract), tables()[extract])


def test_jdbc_reads_every_row_exactly_once_including_null_keys(spark, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = "jdbc:derby:memory:shop;create=true"
    items = tables()["src_order_items"]
    items.append(items[0] | {"item_id": None})
    items_df = create_df(spark, "src_order_items", items)
    items_df.toDF(*map(str.upper, items_df.columns)).write.jdbc(url, "order_items")
    assert_complete_parallel_extract(jdbc_reader(spark, url)("src_order_items"), items)


def test_snapshot_blocks_writers_until_closed(spark, database):
    with sqlite_snapshot(spark, database), pytest.raises(
        sqlite3.OperationalError, match="locked"
    ):
        execute(database, "DELETE FROM products")
    execute(database, "DELETE FROM products")
    with sqlite_snapshot(spark, database) as read:
        assert read("src_products").count() == 0


def test_sqlite_handles_sparse_row_ids_and_type_mismatches(spark, database):
    execute(database, "DELETE FROM products")
    execute(
        database,
        "INSERT INTO products (rowid, product_id, list_price) VALUES"
        " (-9223372036854775808, 'x', 1.5), (9223372036854775807, 2, NULL)",
    )
    with sqlite_snapshot(spark, database) as read:
        rows = {
            (row.product_id, row.list_price) for row in read("src_products").collect()
        }
    assert rows == {(None, "1.5"), (2, None)}
