"""Readers for sources and raw tables stored under a single folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.schemas import TABLE_SCHEMAS, to_ddl
from tillhouse.session import scale_shuffle_partitions
from tillhouse.sources import Reader
from tillhouse.storage.files import Folder
from tillhouse.storage.warehouse import Warehouse


def html_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read ``*.html`` files as price pages, using each file's path as its URL."""
    return _read_whole_files(spark, folder, "*.html").selectExpr(
        "xxhash64(path) AS page_id", "path AS url", "fetched_at", "text AS html"
    )


def json_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read files such as ``page-7.json`` as feed responses. Each subfolder is one pull."""
    return _read_whole_files(spark, folder, "*[0-9].json").select(
        F.xxhash64("path").alias("response_id"),
        F.xxhash64(F.regexp_replace("path", "[^/]*$", "")).alias("pull_id"),
        F.regexp_extract("path", r"(\d+)\.json$", 1).cast("int").alias("page_no"),
        "fetched_at",
        F.lit(200).alias("http_status"),
        F.col("text").alias("body"),
    )


# Readers for sources that a fetcher may save as one file per page.
PAGE_FILE_READERS = {"price_pages": html_files, "order_feed_pages": json_page_files}


def folder_reader(spark: SparkSession, folder: str, suffix: str = "") -> Reader:
    """Return a reader that loads ``<folder>/<name><suffix>.parquet`` with its declared schema.

    If the folder is a warehouse containing the table, that table is read instead, so the same
    jobs run on extracts and on the live warehouse. Fetched sources can also be read from a
    ``<name>/`` subfolder of page files.
    """
    warehouse = Warehouse(spark, folder)

    def read_table(name: str) -> DataFrame:
        path = f"{warehouse.root}/{name}{suffix}"
        if warehouse.table(name + suffix).exists():
            return warehouse.read(name + suffix)
        if name in PAGE_FILE_READERS and Folder(spark, warehouse.root).has(
            name + suffix
        ):
            return scale_shuffle_partitions(PAGE_FILE_READERS[name](spark, path))
        reader = spark.read.schema(to_ddl(TABLE_SCHEMAS[name]))
        return scale_shuffle_partitions(reader.parquet(f"{path}.parquet"))

    return read_table


def _read_whole_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    files = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return files.selectExpr(
        "path",
        "modificationTime AS fetched_at",
        "make_valid_utf8(string(content)) AS text",
    )
