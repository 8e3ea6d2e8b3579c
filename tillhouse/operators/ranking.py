"""Top-N selection, deduplication and row numbering that scale to groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.session import materialize


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in ``rank_col``.

    Spark plans a bounded row number as a window group limit before and after the shuffle. Each
    map task emits at most ``n`` rows per group, which limits skew from hot keys.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n}")


def first_row_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group according to ``order_by``."""
    return top_n_per_group(df, group_cols, order_by, 1, "_position").drop("_position")


def latest_row_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in descending ``order_by`` order, nulls last.

    ``order_by`` should include every relevant column so that only identical rows can tie.
    """
    return first_row_per_group(
        df, key_cols, [F.desc_nulls_last(column) for column in order_by]
    )


def with_row_number(
    df: DataFrame, group_col: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each non-null group. ``order_by`` must have no ties.

    Rows are evenly range-partitioned, numbered within each partition, then offset by the group's
    row count in earlier partitions, so no task has to hold an entire group.
    """
    partitioned = df.repartitionByRange(group_col, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to give both uses below the same partitions.
    partitioned = materialize(partitioned, "ranges")
    counts = partitioned.groupBy(group_col, "_range").count()
    running_count = F.sum("count").over(Window.partitionBy(group_col).orderBy("_range"))
    offsets = counts.select(
        group_col, "_range", (running_count - F.col("count")).alias("_offset")
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(group_col, "_range").orderBy(*order_by)
    )
    return (
        lookup_join(partitioned, offsets, [group_col, "_range"])
        .withColumn(output_col, local_row_number + F.col("_offset"))
        .drop("_range", "_offset")
    )
