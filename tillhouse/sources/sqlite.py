"""Parallel extraction from the shop's transactional SQLite database, for which Spark has no reader.

The database file must be on a file system mounted by every executor. Each task opens it
read-only and fetches one rowid range, so a failed task can safely be retried.
"""

from __future__ import annotations

import sqlite3
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import TABLE_SCHEMAS, DATABASE_TABLES, to_ddl
from tillhouse.session import get_total_cores
from tillhouse.sources import BATCH_ROWS, Reader

LOCK_TIMEOUT_SECONDS = 60
MAX_TASKS_PER_CORE = 16

_ARROW_TYPES = {"bigint": pa.int64(), "string": pa.string()}

# SQLite is dynamically typed, so non-integer values in bigint columns are read as null.
_SELECT_EXPR_BY_TYPE = {
    "bigint": "iif(typeof({0}) = 'integer', {0}, NULL)",
    "string": "CAST({0} AS TEXT)",
}


@contextmanager
def sqlite_snapshot(
    spark: SparkSession,
    path: str,
    tables: Mapping[str, str] = DATABASE_TABLES,
    batch_rows: int = BATCH_ROWS,
) -> Iterator[Reader]:
    """Yield a reader over a consistent snapshot of all tables in the live database.

    ``tables`` maps each extract name to its source table. SQLite cannot share a transaction
    between connections, so the write lock is held instead, which blocks writers but not other
    readers. Write the extracts to the landing area before the context exits.
    """
    uri = Path(path).absolute().as_uri()
    with closing(
        sqlite3.connect(f"{uri}?mode=rw", uri=True, timeout=LOCK_TIMEOUT_SECONDS)
    ) as lock_connection:
        lock_connection.execute("BEGIN IMMEDIATE")
        yield lambda name: _scan_table(
            spark, f"{uri}?mode=ro", tables[name], TABLE_SCHEMAS[name], batch_rows
        )


def _scan_table(
    spark: SparkSession, uri: str, table: str, columns: dict[str, str], batch_rows: int
) -> DataFrame:
    quoted_table = '"' + table.replace('"', '""') + '"'
    with closing(sqlite3.connect(uri, uri=True)) as connection:
        bounds_query = f"SELECT (SELECT min(rowid) FROM {quoted_table}), (SELECT max(rowid) FROM {quoted_table})"
        min_rowid, max_rowid = (
            bound or 0 for bound in connection.execute(bounds_query).fetchone()
        )
    # Aim for at least one task per core, capped so sparse rowids can't create millions of empty tasks.
    num_batches = (max_rowid - min_rowid) // batch_rows + 1
    num_tasks = min(
        max(num_batches, get_total_cores(spark)),
        MAX_TASKS_PER_CORE * get_total_cores(spark),
    )
    stride = (max_rowid - min_rowid) // num_tasks + 1
    select_list = ", ".join(
        _SELECT_EXPR_BY_TYPE[dtype].format(name) for name, dtype in columns.items()
    )
    query = f"SELECT {select_list} FROM {quoted_table} WHERE rowid BETWEEN ? AND ?"
    schema = pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in columns.items())
    ranges = [
        (start, min(start + stride - 1, max_rowid))
        for start in range(min_rowid, max_rowid + 1, stride)
    ]

    def fetch_ranges(
        range_id_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with closing(sqlite3.connect(uri, uri=True)) as connection:
            for range_id in (
                n for batch in range_id_batches for n in batch["id"].to_pylist()
            ):
                cursor = connection.execute(query, ranges[range_id])
                while rows := cursor.fetchmany(batch_rows):
                    yield pa.record_batch(list(zip(*rows)), schema)

    return spark.range(len(ranges), numPartitions=len(ranges)).mapInArrow(
        fetch_ranges, to_ddl(columns)
    )
