"""Define and run streams from a Parquet file source into the warehouse."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.schemas import TABLE_SCHEMAS, to_ddl
from tillhouse.session import configure_session, new_scratch_path
from tillhouse.storage.files import Folder
from tillhouse.storage.warehouse import Warehouse

REPLAY_DELIVERIES = 3

# By default Spark skips files that are a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Stream:
    """A stream of ``table`` rows into ``sink``, normally arriving in ascending ``order``.

    The checkpoint is stored in the warehouse under ``name``, so a stream resumes where it stopped.
    ``state_partitions`` overrides the shuffle partition count for sinks with little state.
    """

    name: str
    table: str
    sink: Callable[[Warehouse, DataFrame], DataStreamWriter]
    order: str = "ingestion_date"
    state_partitions: int | None = None

    def drain(
        self, warehouse: Warehouse, source_path: str, batch_files: int | None = None
    ) -> None:
        """Process all available files under ``source_path``, recursively, and then stop.

        ``batch_files`` limits the number of files per micro-batch, processing the oldest first.
        """
        writer = self._writer(warehouse, source_path, batch_files)
        writer.trigger(availableNow=True).start().awaitTermination()

    def follow(
        self,
        warehouse: Warehouse,
        source_path: str,
        every_seconds: int,
        batch_files: int | None = None,
    ) -> StreamingQuery:
        """Poll for new files until the returned query is stopped."""
        writer = self._writer(warehouse, source_path, batch_files)
        return writer.trigger(processingTime=f"{every_seconds} seconds").start()

    def replay(
        self,
        warehouse: Warehouse,
        df: DataFrame,
        num_deliveries: int = REPLAY_DELIVERIES,
    ) -> None:
        """Backfill from stored rows, restarting from the checkpoint for each delivery of files."""
        spark = warehouse.spark
        staging_folder = Folder(spark, new_scratch_path(spark, "deliveries"))
        source_folder = Folder(spark, new_scratch_path(spark, "inbox"))
        self._write_deliveries(df, num_deliveries, staging_folder.path)
        for delivery_id in sorted(
            int(name.partition("=")[2]) for name in staging_folder.names()
        ):
            staging_folder.move(
                f"delivery={delivery_id}", source_folder, f"delivery-{delivery_id}"
            )
            self.drain(warehouse, source_folder.path)

    def _write_deliveries(
        self, df: DataFrame, num_deliveries: int, output_path: str
    ) -> None:
        """Write ``df`` in roughly equal partitions by ``order`` quantile, keeping ties together."""
        quantiles = [i / num_deliveries for i in range(1, num_deliveries + 1)]
        # Collect the bounds as strings, because Python would convert timestamps to its local time zone.
        bounds = df.agg(
            F.percentile_approx(self.order, quantiles).cast("array<string>")
        ).first()[0]
        if bounds is None:
            df.write.parquet(f"{output_path}/delivery=0")
            return
        dtype = TABLE_SCHEMAS[self.table][self.order]
        exceeds_bounds = [
            F.col(self.order) > F.lit(bound).cast(dtype) for bound in bounds
        ]
        delivery_id = F.zeroifnull(
            sum(condition.cast("int") for condition in exceeds_bounds)
        )
        df.withColumn("delivery", delivery_id).write.parquet(
            output_path, partitionBy="delivery"
        )

    def _writer(
        self, warehouse: Warehouse, source_path: str, batch_files: int | None
    ) -> DataStreamWriter:
        spark = warehouse.spark
        if self.state_partitions:
            spark = configure_session(spark.newSession())
            spark.conf.set("spark.sql.shuffle.partitions", self.state_partitions)
        reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[self.table]))
        reader = reader.option("maxFileAge", _MAX_FILE_AGE)
        if batch_files:
            reader = reader.option("maxFilesPerTrigger", batch_files)
        writer = self.sink(
            warehouse, reader.parquet(source_path, recursiveFileLookup=True)
        )
        return writer.option(
            "checkpointLocation", f"{warehouse.root}/stream_progress/{self.name}"
        )
