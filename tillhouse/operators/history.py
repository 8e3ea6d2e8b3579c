"""SCD Type 2 history and point-in-time totals for each load.

Per-key windows run on rows already deduplicated to one per key and load, so their size is bounded
by the number of loads regardless of skew in the raw data.
"""

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import union_all
from tillhouse.session import materialize, create_small_df
from tillhouse.storage.table import Table

# Closed versions are partitioned by their end date. This partition value sorts after any date.
OPEN_PARTITION = "open"


def build_scd2_versions(
    snapshots: DataFrame, key: str, tracked: Sequence[str]
) -> DataFrame:
    """Convert snapshots (one row per key and ``valid_from``) into versions with a ``valid_to``.

    A row opens a version if it is the first for its key or differs from the previous row in a
    tracked column. The version keeps all of that row's values, tracked or not.
    """
    key_window = Window.partitionBy(key).orderBy("valid_from")
    tracked_values = F.struct(*tracked)
    return (
        snapshots.withColumn(
            "_opens", ~tracked_values.eqNullSafe(F.lag(tracked_values).over(key_window))
        )
        .filter("_opens")
        .drop("_opens")
        .withColumn("valid_to", F.lead("valid_from").over(key_window))
    )


def replay_history(
    table: Table,
    since: dt.datetime,
    snapshots: DataFrame,
    key: str,
    tracked: Sequence[str],
    **notes: object,
) -> None:
    """Roll back a stored history to just before ``since`` (UTC) and apply snapshots from then on.

    Both steps happen in a single commit. A run newer than all others needs no rollback and only
    closes and opens versions. A corrected or late run can also delete, update or reopen them. Keys
    missing from ``snapshots`` stay open, and versions closed on earlier dates are not read.
    """
    partition_col = table.layout.partition_by
    affected_partitions = {
        partition for partition in table.partitions() if partition >= str(since.date())
    }
    if affected_partitions:
        prior_versions = table.read(affected_partitions).filter(
            f"valid_from < TIMESTAMP '{since}'"
        )
        snapshots = prior_versions.select(*snapshots.columns).unionByName(snapshots)
    partition_value = F.expr(f"nvl(string(date(valid_to)), '{OPEN_PARTITION}')")
    history = build_scd2_versions(snapshots, key, tracked).withColumn(
        partition_col, partition_value
    )
    if affected_partitions - {OPEN_PARTITION}:
        # A rerun closes the same versions again, so avoid rewriting unchanged partitions.
        history = materialize(history, "history")
        affected_partitions = _find_changed_partitions(
            table.read(affected_partitions), history, partition_col
        )
        history = history.filter(F.col(partition_col).isin([*affected_partitions]))
    table.replace(history, affected_partitions, **notes)


def _find_changed_partitions(
    stored: DataFrame, replayed: DataFrame, partition_col: str
) -> set[str]:
    unmatched = (
        union_all([stored, replayed])
        .groupBy(*stored.columns)
        .count()
        .filter("count = 1")
    )
    return set(unmatched.agg(F.collect_set(partition_col)).first()[0])


def get_load_dates(raw: DataFrame) -> list[dt.date]:
    """Collect the distinct ingestion dates in ascending order (at most one per calendar day)."""
    return sorted(row[0] for row in raw.select("ingestion_date").distinct().collect())


def build_load_calendar(raw: DataFrame) -> DataFrame:
    """Return one row per ``ingestion_date`` with its ``previous_date`` and ``next_date``."""
    dates = get_load_dates(raw)
    rows = [
        {"previous_date": previous_date, "ingestion_date": date, "next_date": next_date}
        for previous_date, date, next_date in zip(
            [None, *dates], dates, [*dates[1:], None]
        )
    ]
    schema = "ingestion_date date, previous_date date, next_date date"
    return create_small_df(raw.sparkSession, rows, schema)


def totals_as_of(
    df: DataFrame,
    key: str,
    group_col: str,
    measures: Mapping[str, Column],
    dates: Sequence[dt.date],
) -> DataFrame:
    """Compute ``row_count`` and sums of each key's latest row by non-null group and ``as_of_date``.

    ``df`` must have one row per key and ``ingestion_date``. Each row contributes a positive delta
    on that date and a negative delta when it is superseded, so one pass covers all dates. A group
    is reported from its first row on, even after it becomes empty.
    """
    replaced_on = F.lead("ingestion_date").over(
        Window.partitionBy(key).orderBy("ingestion_date")
    )
    measures = {"row_count": F.lit(1), **measures}
    deltas = (
        df.withColumn("_replaced_on", replaced_on)
        .select(
            group_col,
            *(value.alias(name) for name, value in measures.items()),
            F.expr("stack(2, ingestion_date, 1, _replaced_on, -1) AS (_day, _sign)"),
        )
        .filter(f"{group_col} IS NOT NULL AND _day IS NOT NULL")
        .groupBy(group_col, "_day")
        .agg(*(F.expr(f"sum(_sign * {name}) AS {name}") for name in measures))
    )
    group_window = Window.partitionBy(group_col).orderBy("_day")
    running_totals = deltas.select(
        group_col,
        "_day",
        F.lead("_day").over(group_window).alias("_next_day"),
        *(F.sum(name).over(group_window).alias(name) for name in measures),
        F.lit(list(dates)).cast("array<date>").alias("_dates"),
    )
    covered_dates = (
        "filter(_dates, d -> d >= _day AND (_next_day IS NULL OR d < _next_day))"
    )
    return running_totals.selectExpr(
        f"explode({covered_dates}) AS as_of_date", group_col, *measures
    )
