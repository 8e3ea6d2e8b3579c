"""Incremental upserts and summary refreshes for tables partitioned by day."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import union_all
from tillhouse.operators.pruning import find_candidate_ranges
from tillhouse.operators.ranking import latest_row_per_key
from tillhouse.session import cached, get_total_cores
from tillhouse.storage.table import Table, format_partition_column


def upsert(
    table: Table,
    rows: DataFrame,
    key: str,
    order_by: Sequence[str] = (),
    delete_keys: DataFrame | None = None,
    **metadata: object,
) -> None:
    """Merge ``rows``, one per non-null integer key, into ``table`` in a single commit.

    An incoming row replaces the existing row with the same key. If ``order_by`` is set, it must
    also be greater in those columns. Existing rows matching ``delete_keys`` are deleted first.
    Only partitions that gain or lose rows are rewritten, and any left empty are dropped. An
    unpartitioned table is rewritten in full.
    """
    if not table.exists():
        table.overwrite(rows, **metadata)
    elif not table.layout.partition_by:
        table.overwrite(
            _merge_rows(table.read(), rows, key, order_by, delete_keys), **metadata
        )
    else:
        with cached(rows):
            keys = rows.select(
                key, format_partition_column(table.layout.partition_by).alias("day")
            )
            keys = keys if delete_keys is None else union_all([keys, delete_keys])
            days, key_ranges = _find_affected_days(table, keys, key)
            if days:
                merged_df = _merge_rows(
                    table.read(days), rows, key, order_by, delete_keys
                )
                metadata |= {
                    "key_ranges": key_ranges,
                    "ranged_version": table.version() + 1,
                }
                table.replace(merged_df, days, **metadata)


def _merge_rows(
    target_df: DataFrame,
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    delete_keys: DataFrame | None,
) -> DataFrame:
    if delete_keys is not None:
        target_df = target_df.join(delete_keys, key, "left_anti")
    if order_by:
        return latest_row_per_key(target_df.unionByName(rows), [key], order_by)
    return target_df.join(rows.select(key), key, "left_anti").unionByName(rows)


def _find_affected_days(
    table: Table, keys: DataFrame, key: str
) -> tuple[set[str], dict]:
    """Return the partitions that hold or will receive ``keys``, and the key ranges of the rest.

    A partition is scanned once after each write to compute its min/max key range. After that, it
    is scanned only if an incoming key falls within that range.
    """
    metadata = table.notes()
    key_ranges = (
        dict(metadata["key_ranges"])
        if metadata.get("ranged_version") == table.version()
        else {}
    )
    days = set(keys.agg(F.collect_set("day")).first()[0])
    known_ranges = {
        day: bounds for day, bounds in key_ranges.items() if day not in days
    }
    if candidate_days := (
        table.partitions() - days - known_ranges.keys()
    ) | find_candidate_ranges(known_ranges, keys, key):
        day_col = format_partition_column(table.layout.partition_by)
        flagged_df = table.read(candidate_days).join(
            keys.selectExpr(key, "1 AS _wanted"), key, "left"
        )
        day_stats = (
            flagged_df.groupBy(day_col)
            .agg(F.min(key), F.max(key), F.count("_wanted"))
            .collect()
        )
        key_ranges |= {
            day: [min_key, max_key] for day, min_key, max_key, _ in day_stats
        }
        days |= {day for day, *_, match_count in day_stats if match_count}
    return days, {day: bounds for day, bounds in key_ranges.items() if day not in days}


def refresh_summary(
    summary: Table,
    detail: Table,
    summarize: Callable[[DataFrame], DataFrame],
    day_col: str,
    stale_days: Collection[str] | None = (),
    **metadata: object,
) -> set[str]:
    """Recompute ``summary`` for the days that changed in ``detail``, and return those days.

    ``day_col`` is the summary column matching the detail table's partition column. If the summary
    is also partitioned by it, files for other days are untouched; otherwise their rows are copied.
    The summary records the last processed detail version, so the next call catches up after an
    interruption. ``stale_days`` are also recomputed; pass None for a full refresh.
    """
    last_version = summary.notes().get("detail_version", 0)
    metadata["detail_version"] = detail.version()
    full_refresh = stale_days is None or not detail.remembers(last_version)
    days = (
        detail.partitions()
        if full_refresh
        else detail.changed_partitions(last_version) | set(stale_days)
    )
    if not days and not full_refresh and metadata.items() <= summary.notes().items():
        return days
    summary_df = summarize(detail.read(days))
    if summary.layout.partition_by == day_col:
        # A daily summary is small regardless of input size, so write one file per day.
        days_to_replace = summary.partitions() if full_refresh else days
        summary.replace(
            summary_df.repartition(get_total_cores(summary.spark), day_col),
            days_to_replace,
            **metadata,
        )
        return days
    if not full_refresh:
        summary_df = (
            summary.read()
            .filter(~format_partition_column(day_col).isin([*days]))
            .unionByName(summary_df)
        )
    summary.overwrite(summary_df.hint("rebalance"), **metadata)
    return days
