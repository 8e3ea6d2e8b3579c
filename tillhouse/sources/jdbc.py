"""Parallel extraction from a transactional database over JDBC."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.schemas import TABLE_SCHEMAS, DATABASE_TABLES
from tillhouse.sources import BATCH_ROWS, Reader

# The database also serves production traffic, so it limits parallelism rather than the cluster.
CONNECTIONS_PER_TABLE = 16


def jdbc_reader(
    spark: SparkSession,
    url: str,
    tables: Mapping[str, str] = DATABASE_TABLES,
    connections: int = CONNECTIONS_PER_TABLE,
    **options: str,
) -> Reader:
    """Return a reader that loads each extract in parallel by key range, including null keys.

    ``options`` are passed to Spark's JDBC source. Each connection has its own transaction: for a
    consistent read, use a paused replica or import a shared snapshot in ``sessionInitStatement``.
    """

    def load(**overrides: object) -> DataFrame:
        jdbc_options = {"url": url, "fetchsize": BATCH_ROWS, **options, **overrides}
        return spark.read.format("jdbc").options(**jdbc_options).load()

    def read_table(name: str) -> DataFrame:
        table, schema = tables[name], TABLE_SCHEMAS[name]
        key_col = next(iter(schema))
        bounds_query = (
            f"SELECT min({key_col}) AS lowest, max({key_col}) AS highest FROM {table}"
        )
        lower_bound, upper_bound = (
            int(bound or 0) for bound in load(query=bounds_query).collect()[0]
        )
        df = load(
            dbtable=table,
            partitionColumn=key_col,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=connections,
        )
        return df.select(
            *(F.col(c).try_cast(dtype).alias(c) for c, dtype in schema.items())
        )

    return read_table
