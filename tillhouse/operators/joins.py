"""Joins between a large, skewed fact table and a lookup table with few rows per key."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup`` to ``facts``, tolerating skewed join keys in ``facts``.

    No broadcast hint is used, since customers and products grow with the data. Spark broadcasts
    ``lookup`` if it is below the broadcast threshold, and otherwise splits the skewed partitions
    of ``facts`` across multiple tasks.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return facts.join(_allow_skew_split(lookup, join_keys[0]), join_keys, how)


def shuffle_lookup_join(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Run ``lookup_join`` as a sort-merge join, never broadcasting either side.

    Spark estimates size from compressed files and ignores later explodes, so a broadcast can send
    the driver a hundred times the broadcast threshold.
    """
    return lookup_join(facts, lookup.hint("merge"), on, how)


def as_of_join(
    facts: DataFrame, history: DataFrame, key: str, timestamp_col: str
) -> DataFrame:
    """Join each fact to the version of its key that was valid at ``timestamp_col``.

    Facts that predate the first version match that version, facts with a null timestamp match the
    current version, and facts without history get nulls. A key has at most one version per run,
    which bounds the candidates for each fact. Skew is handled as in ``lookup_join``.
    """
    has_prior_version = (
        F.row_number().over(Window.partitionBy(key).orderBy("valid_from")) > 1
    )
    versions = history.withColumn(
        "valid_from", F.when(has_prior_version, F.col("valid_from"))
    )
    join_condition = F.expr(f"""
        {key} = _version_key AND CASE
            WHEN {timestamp_col} IS NULL THEN valid_to IS NULL
            ELSE (valid_from IS NULL OR valid_from <= {timestamp_col})
                AND (valid_to IS NULL OR {timestamp_col} < valid_to)
        END
        """)
    versions = _allow_skew_split(versions, key).withColumnRenamed(key, "_version_key")
    return facts.join(versions, join_condition, "left").drop(
        "_version_key", "valid_from", "valid_to"
    )


def find_unmatched_rows(df: DataFrame, other: DataFrame) -> DataFrame:
    """Anti-join ``df`` to ``other`` on all of ``df``'s columns (null-safe), keeping duplicates."""
    hash_and_row = F.xxhash64(*df.columns), F.struct(*df.columns)
    left = df.select(*hash_and_row).toDF("hash", "row")
    right = other.select(*hash_and_row).toDF("other_hash", "other")
    # Use BETWEEN instead of "=" so the hash is the only sort key in the sort-merge join.
    is_equal = F.expr("hash = other_hash AND row BETWEEN other AND other")
    return left.join(right.hint("merge"), is_equal, "left_anti").select("row.*")


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _allow_skew_split(lookup: DataFrame, key: str) -> DataFrame:
    # Spark splits a skewed join only if both sides come directly from the join's own shuffles.
    # A side that was just deduplicated on the join key would reuse that partitioning and prevent
    # the split, so wrap the key in a no-op expression to force a new shuffle.
    return lookup.withColumn(key, F.expr(f"greatest({key}, {key})"))
