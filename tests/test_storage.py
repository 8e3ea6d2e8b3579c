import datetime as dt
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tillhouse.session import new_scratch_path
from tillhouse.storage.files import Folder
from tillhouse.storage.table import TableLayout, Table
from tillhouse.storage.warehouse import MAX_LANDED_FILE_ROWS, JobRun


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), TableLayout("part"))


def create_partition_df(spark, *rows):
    return spark.createDataFrame(rows, "part string, value int")


def collect_sorted(df):
    return sorted(map(tuple, df.collect()), key=lambda row: row[1])


def test_replace_overwrites_or_clears_only_specified_partitions(spark, table):
    table.overwrite(create_partition_df(spark, ("a", 1), ("b", 2), (None, 3), ("c", 4)))
    original_files = table.read(["c"]).inputFiles()
    table.replace(create_partition_df(spark, ("a", 5)), ["a", "b", None])
    assert collect_sorted(table.read()) == [("c", 4), ("a", 5)]
    assert table.read(["c"]).inputFiles() == original_files
    assert len(table.changed_partitions(since_version=1)) == 3


def test_numeric_looking_partition_values_remain_strings(spark, table):
    rows = [("000000000012", 1), ("12345e678901", 2)]
    table.overwrite(create_partition_df(spark, *rows))
    assert collect_sorted(table.read()) == rows


def test_failed_write_leaves_table_unchanged(spark, table):
    table.overwrite(create_partition_df(spark, ("a", 1)))
    failing_df = create_partition_df(spark, ("a", 1), ("a", 0)).selectExpr(
        "part", "int(1 DIV value) AS value"
    )
    with pytest.raises(PySparkException):
        table.overwrite(failing_df)
    assert collect_sorted(table.read()) == [("a", 1)]


def test_reader_keeps_snapshot_when_table_is_overwritten_from_itself(spark, table):
    table.overwrite(create_partition_df(spark, ("a", 1)))
    snapshot_df = table.read()
    table.overwrite(snapshot_df.withColumn("value", F.col("value") + 1))
    assert (collect_sorted(snapshot_df), collect_sorted(table.read())) == (
        [("a", 1)],
        [("a", 2)],
    )


def test_put_is_idempotent_per_partition(spark, table):
    for partition, value in [("x", 1), ("y", 2), ("x", 3)]:
        table.put(create_partition_df(spark, ("ignored", value)), partition)
    assert collect_sorted(table.read()) == [("y", 2), ("x", 3)]


def test_append_rejects_schema_mismatch(spark, table):
    table.overwrite(create_partition_df(spark, ("a", 1)))
    with pytest.raises(ValueError, match="differ"):
        table.append(
            create_partition_df(spark, ("b", 1)).withColumn("value", F.lit("text"))
        )


def test_commit_metadata_is_computed_from_written_rows_and_persists_across_writes(
    spark, table
):
    table.overwrite(
        create_partition_df(spark, ("a", 1), ("b", 4)),
        total=F.sum("value"),
        source="first",
    )
    table.append(create_partition_df(spark, ("c", 2)), source="second")
    assert Table(spark, table.path).notes() == {"total": 5, "source": "second"}


def test_unused_folders_are_exactly_those_without_current_rows(spark, table):
    table.overwrite(create_partition_df(spark, ("a", 1)))
    table.overwrite(create_partition_df(spark, ("a", 2), ("b", 3)))
    table.replace(create_partition_df(spark, ("a", 4)), ["a"])
    files = [
        file
        for folder in table.unused_folders()
        for file in Path(folder).rglob("*.parquet")
    ]
    assert sorted(
        pq.ParquetFile(file).read()["value"][0].as_py() for file in files
    ) == [1, 2]


@pytest.mark.parametrize("lost", [0, 1])
def test_table_tolerates_missing_old_commit(spark, table, lost):
    for value in range(3):
        table.overwrite(create_partition_df(spark, ("a", value)))
    sorted(Path(table.path, "commits").glob("*.json"))[lost].unlink()
    reopened = Table(spark, table.path, table.layout)
    assert reopened.changed_partitions(since_version=2 - lost) == {"a"}
    reopened.append(create_partition_df(spark, ("b", 3)))
    assert (table.version(), collect_sorted(table.read())) == (4, [("a", 2), ("b", 3)])


def test_reading_unwritten_table_raises(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("one.json", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("one.json", "second")
    assert folder.read_text("one.json") == "first"


def test_landing_files_respect_row_limit_and_directory_layout(spark, warehouse):
    landing = warehouse.landing("raw_order_items", dt.date(2025, 7, 1), "abc")
    landing.overwrite(spark.range(MAX_LANDED_FILE_ROWS * 2 + 5, numPartitions=1))
    folder = Path(warehouse.root, "landing/raw_order_items/dt=2025-07-01/run_id=abc")
    row_counts = sorted(
        pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet")
    )
    assert row_counts == [5, MAX_LANDED_FILE_ROWS, MAX_LANDED_FILE_ROWS]


def test_clustered_layout_splits_large_partition_into_non_overlapping_files(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), TableLayout("part", cluster_by=("id",)))
    table.overwrite(spark.range(8000).selectExpr("hash(id) AS id", "'heavy' AS part"))
    ids_per_file = sorted(
        pq.ParquetFile(f).read()["id"].to_pylist() for f in tmp_path.rglob("*.parquet")
    )
    all_ids = [value for values in ids_per_file for value in values]
    assert len(ids_per_file) > 4 and all_ids == sorted(all_ids)


@pytest.mark.parametrize(
    ("partitions", "passes"), [(1, 2), (40, 1)], ids=["heavy", "light"]
)
def test_clustered_write_recomputes_input_only_when_splitting_partition(
    spark, tmp_path, partitions, passes
):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    df = spark.range(8000).selectExpr(
        "hash(id) AS id", f"string(id % {partitions}) AS part"
    )
    table = Table(spark, str(tmp_path), TableLayout("part", cluster_by=("id",)))
    table.overwrite(df.mapInArrow(count_rows, df.schema), like=df)
    assert (row_counter.value, table.read().count()) == (8000 * passes, 8000)
    for folder in map(Path, table.folders()):
        ids_per_file = sorted(
            pq.ParquetFile(f).read()["id"].to_pylist() for f in folder.glob("*.parquet")
        )
        all_ids = [value for values in ids_per_file for value in values]
        assert all_ids == sorted(all_ids) and (len(ids_per_file) > 1) == (
            partitions == 1
        )


def test_run_id_rejects_path_traversal():
    with pytest.raises(ValueError):
        JobRun(dt.date(2025, 7, 1), "../other")


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "x")
