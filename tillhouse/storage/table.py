"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place exposes partial writes to readers, cannot read from its own target,
and never clears a partition that receives no rows. Instead, every write goes to a new folder, and
a small commit file then lists the folders that make up the table::

    <table>/data/write_id=<id>/<column>=<value>/part-*.parquet
    <table>/commits/0000000007.json

Nothing is deleted: an interrupted write is never committed, and a DataFrame keeps reading the
snapshot it was created from. Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.session import estimate_task_count, scale_shuffle_partitions
from tillhouse.storage.files import Folder

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_WRITE_ID = StructField("write_id", StringType())

# A partition is skewed if it holds more than this many tasks' worth of rows.
_TASKS_PER_SKEWED_PARTITION = 2
# Hash partitioning is uneven, so use more, smaller tasks to balance the load.
_HASH_BUCKETS_PER_TASK = 2


@dataclass(frozen=True)
class TableLayout:
    """The physical file layout of a table. By default, rows are written without a shuffle.

    With ``cluster_by``, rows are range-partitioned by the partition column and then by these
    columns, so a skewed day or customer is spread over many tasks and file ranges don't overlap.
    ``sparse`` rebalances the output of a highly selective scan to avoid small files.
    """

    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    sparse: bool = False
    max_file_rows: int = 0

    def arranged(self, rows: DataFrame, like: DataFrame | None = None) -> DataFrame:
        """Repartition and sort ``rows`` for writing in this layout.

        Range partitioning evaluates the input twice because it samples for bounds. ``like`` is a
        cheaper DataFrame with a similar partition distribution; if it shows no skew, rows are
        hash-partitioned by the partition column instead.
        """
        if not self.cluster_by:
            return rows.hint("rebalance") if self.sparse else rows
        sort_cols = [self.partition_by, *self.cluster_by]
        # Writing many small partitions from one task is slow, so don't leave the task count to AQE.
        num_tasks = estimate_task_count(rows)
        if (
            like is not None
            and self._largest_share(like) * num_tasks <= _TASKS_PER_SKEWED_PARTITION
        ):
            repartitioned_df = rows.repartition(
                num_tasks * _HASH_BUCKETS_PER_TASK, self.partition_by
            )
        else:
            repartitioned_df = rows.repartitionByRange(num_tasks, *sort_cols)
        return repartitioned_df.sortWithinPartitions(*sort_cols)

    def _largest_share(self, rows: DataFrame) -> float:
        partition_counts_df = rows.groupBy(self.partition_by).count()
        return partition_counts_df.selectExpr(
            "nvl(max(count) / sum(count), 1D)"
        ).first()[0]


@dataclass(frozen=True)
class Commit:
    """A table version: its schema, data folders and writer-supplied metadata (``notes``)."""

    version: int = 0
    schema: dict = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)


def partition_text(value: object) -> str:
    """Format a date, label or None as it appears in a partition folder name."""
    return NULL_PARTITION if value is None else str(value)


def format_partition_column(column: str) -> Column:
    """Return an expression that formats a column's values as ``partition_text`` does."""
    return F.expr(f"nvl(string({column}), '{NULL_PARTITION}')")


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _generate_write_dir_name() -> str:
    return f"{_WRITE_ID.name}={uuid.uuid4().hex}"


def _format_commit_filename(version: int) -> str:
    return f"{version:010d}.json"


class Table:
    """A versioned table. Partitions are identified by value or by their ``partition_text`` form.

    Every write accepts ``notes``, metadata that is committed with the rows and persists until a
    later write updates it. Aggregate Column values are evaluated over the rows being written.
    ``like`` is passed to ``TableLayout.arranged`` and does not affect which rows are stored.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: TableLayout = TableLayout()
    ):
        self.spark = spark
        self.path = path
        self.layout = layout
        self._commits = Folder(spark, f"{path}/commits")
        self._latest = 0
        self._last_read = Commit()

    def version(self) -> int:
        """Return the latest version number. Earlier commits may have been expired."""
        latest_version = self._latest
        if (
            not latest_version
            or self.remembers(latest_version + 1)
            or not self.remembers(latest_version)
        ):
            latest_version = self._latest = int(
                (self._commits.last("*.json") or "0").removesuffix(".json")
            )
        return latest_version

    def remembers(self, version: int) -> bool:
        """Return whether the commit file for ``version`` still exists to diff against."""
        return self._commits.has(_format_commit_filename(version))

    def can_read(self, version: int) -> bool:
        """Return whether the commit file and all data folders of ``version`` still exist."""
        data_folder = Folder(self.spark, f"{self.path}/data")
        return self.remembers(version) and all(
            map(data_folder.has, self.commit(version).folders)
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version() > 0

    def commit(self, version: int | None = None) -> Commit:
        """Load the commit for ``version`` (default: latest). Version 0 precedes the first write."""
        if version is None:
            version = self.version()
        if version == 0:
            return Commit()
        commit = self._last_read
        if commit.version != version:
            commit = Commit(
                **json.loads(self._commits.read_text(_format_commit_filename(version)))
            )
            self._last_read = commit
        return commit

    def notes(self) -> dict[str, Any]:
        """Return the metadata accumulated across all commits."""
        return dict(self.commit().notes)

    def partitions(self, version: int | None = None) -> set[str]:
        """Return the non-empty partitions as of ``version`` (default: latest)."""
        return set(map(_parse_partition_value, self.commit(version).folders))

    def changed_partitions(self, since_version: int) -> set[str]:
        """Return the partitions with files added or removed after ``since_version``."""
        changed_folders = set(self.commit(since_version).folders) ^ set(
            self.commit().folders
        )
        return set(map(_parse_partition_value, changed_folders))

    def folders(self) -> list[str]:
        """Return the paths of the current data folders, for use with any Parquet reader."""
        return [
            f"{self.path}/data/{folder}" for folder in self._written_commit().folders
        ]

    def file_count(self) -> int:
        """Return the number of data files in the current version."""
        return sum(
            Folder(self.spark, folder).count("*.parquet") for folder in self.folders()
        )

    def unused_folders(self) -> list[str]:
        """Return the data folders left by earlier versions and uncommitted writes, for cleanup."""
        active_folders = set(self._written_commit().folders)
        active_parents = {
            folder.partition("/")[0] for folder in active_folders
        } - active_folders
        stored_folders = []
        for write_dir in Folder(self.spark, f"{self.path}/data").names():
            stored_folders += (
                self._partition_folders(write_dir)
                if write_dir in active_parents
                else [write_dir]
            )
        return [
            f"{self.path}/data/{folder}"
            for folder in stored_folders
            if folder not in active_folders
        ]

    def read(
        self, partitions: Iterable[object] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the latest or a given version, pruning to any ``partitions`` before file listing."""
        commit = self._written_commit(version)
        schema = StructType.fromJson(commit.schema)
        folders = commit.folders
        if partitions is not None:
            selected_partitions = set(map(partition_text, partitions))
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in selected_partitions
            ]
        if not folders:
            null_cols = [
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in schema
            ]
            return self.spark.range(0).select(*null_cols)
        reader = self.spark.read.schema(StructType([*schema, _WRITE_ID]))
        paths = [f"{self.path}/data/{folder}" for folder in folders]
        df = reader.option("basePath", f"{self.path}/data").parquet(*paths)
        return scale_shuffle_partitions(df).selectExpr(
            *(f"`{name}`" for name in schema.names)
        )

    def overwrite(
        self, rows: DataFrame, like: DataFrame | None = None, **notes: Any
    ) -> None:
        """Replace all rows."""
        self._write(rows, self.commit(), [], notes, like)

    def append(self, rows: DataFrame, **notes: Any) -> None:
        """Append rows without rewriting existing files."""
        self.replace(rows, [], **notes)

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable[object],
        like: DataFrame | None = None,
        **notes: Any,
    ) -> None:
        """Drop the given partitions, even those that receive no new rows, and append ``rows``."""
        previous_commit = self.commit()
        dropped_partitions = set(map(partition_text, partitions))
        retained_folders = [
            folder
            for folder in previous_commit.folders
            if _parse_partition_value(folder) not in dropped_partitions
        ]
        self._write(rows, previous_commit, retained_folders, notes, like)

    def put(self, rows: DataFrame, partition_value: object, **notes: Any) -> None:
        """Overwrite a single partition with ``rows``, so that reruns are idempotent."""
        self.replace(
            rows.withColumn(self.layout.partition_by, F.lit(partition_value)),
            [partition_value],
            **notes,
        )

    def note(self, **notes: Any) -> None:
        """Create a metadata-only commit. Values must be plain values rather than Columns."""
        previous_commit = self._written_commit()
        self._commit(
            previous_commit,
            StructType.fromJson(previous_commit.schema),
            previous_commit.folders,
            notes,
        )

    def adopt(self, parent: Folder, name: str, schema: StructType) -> None:
        """Replace all rows by moving a folder of unpartitioned Parquet files into the table."""
        write_dir = _generate_write_dir_name()
        parent.move(name, Folder(self.spark, f"{self.path}/data"), write_dir)
        self._commit(self.commit(), schema, [write_dir], {})

    def _written_commit(self, version: int | None = None) -> Commit:
        commit = self.commit(version)
        if commit.version == 0:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        return commit

    def _partition_folders(self, write_dir: str) -> list[str]:
        names = Folder(self.spark, f"{self.path}/data/{write_dir}").names()
        return [f"{write_dir}/{name}" for name in names]

    def _write(
        self,
        rows: DataFrame,
        previous_commit: Commit,
        retained_folders: list,
        notes: dict,
        like: DataFrame | None,
    ) -> None:
        if retained_folders and set(rows.dtypes) != _get_column_types(previous_commit):
            raise ValueError(
                f"columns {rows.dtypes} differ from those stored at {self.path}"
            )
        output_df = self.layout.arranged(rows, like)
        observation = Observation()
        metric_exprs = [
            note.alias(name) for name, note in notes.items() if isinstance(note, Column)
        ]
        if metric_exprs:
            # Observe in the final stage, where a retried task is counted only once.
            output_df = output_df.observe(observation, *metric_exprs)

        write_dir = _generate_write_dir_name()
        writer = output_df.write.option("maxRecordsPerFile", self.layout.max_file_rows)
        writer.parquet(
            f"{self.path}/data/{write_dir}", partitionBy=self.layout.partition_by
        )
        new_folders = (
            self._partition_folders(write_dir)
            if self.layout.partition_by
            else [write_dir]
        )
        metrics = observation.get if metric_exprs else {}
        self._commit(
            previous_commit,
            rows.schema,
            retained_folders + new_folders,
            notes | metrics,
        )

    def _commit(
        self, previous_commit: Commit, schema: StructType, folders: list, notes: dict
    ) -> None:
        schema_json = schema.toNullable().jsonValue()
        commit = Commit(
            previous_commit.version + 1,
            schema_json,
            folders,
            previous_commit.notes | notes,
        )
        self._commits.publish_text(
            _format_commit_filename(commit.version), json.dumps(asdict(commit))
        )
        self._latest, self._last_read = commit.version, commit


def _get_column_types(commit: Commit) -> set[tuple[str, str]]:
    schema = StructType.fromJson(commit.schema)
    return {(column.name, column.dataType.simpleString()) for column in schema}
