"""Partition and file layout statistics for the stored items table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def daily_partition_stats(stored_items: DataFrame) -> DataFrame:
    """Return the item, customer and data file counts and the customer id range per daily partition."""
    partition_stats = stored_items.groupBy("item_day").agg(
        F.expr("count(*) AS item_count"),
        F.expr("count(DISTINCT customer_id) AS customers"),
        F.expr("min(customer_id) AS min_customer_id"),
        F.expr("max(customer_id) AS max_customer_id"),
    )
    # A second distinct count would triple the rows aggregated above; this scan reads no data columns.
    files = stored_items.select(
        F.col("item_day").alias("day"), F.input_file_name()
    ).distinct()
    file_counts = files.groupBy("day").agg(F.expr("count(*) AS file_count"))
    return partition_stats.join(file_counts, F.expr("item_day <=> day")).drop("day")
