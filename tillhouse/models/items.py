"""Incremental staging of order items, the only table too large for a daily full refresh."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.models.staging import ITEMS
from tillhouse.operators.upsert import upsert
from tillhouse.storage.table import Table

ITEM_COLUMNS = (*ITEMS.columns, "ingestion_date")
INITIAL_HIGH_WATER_MARK = dt.date(1900, 1, 1)


def stage_items(raw: DataFrame) -> DataFrame:
    """Deduplicate and cast raw items, keeping each row's ``ingestion_date``."""
    return ITEMS.typed(ITEMS.winners(raw), "ingestion_date")


def with_item_day(items: DataFrame) -> DataFrame:
    """Add the ``item_day`` partition column: the UTC date, or null if ``item_ts`` is null."""
    return items.withColumn("item_day", F.to_date("item_ts"))


def get_high_water_mark(table: Table) -> dt.date:
    """Return the latest stored ``ingestion_date`` from commit metadata, without a table scan."""
    high_water_mark = table.notes().get("mark")
    return (
        dt.date.fromisoformat(high_water_mark)
        if high_water_mark
        else INITIAL_HIGH_WATER_MARK
    )


def merge_new_items(
    table: Table, raw: DataFrame, reload_from: dt.date | None = None
) -> None:
    """Upsert raw loads newer than the table's high-water mark, or all loads on the first run.

    The high-water mark is pushed down to the scan as a literal, so earlier loads are not read.
    This also skips loads that were replaced after being merged. Use ``reload_from`` to restage
    loads from that date on and upsert only the items that differ from the stored ones.
    """
    high_water_mark = get_high_water_mark(table)
    if not table.exists():
        incoming = stage_items(raw)
    elif reload_from is None or reload_from > high_water_mark:
        incoming = stage_items(raw.filter(F.col("ingestion_date") > high_water_mark))
    else:
        is_reloaded = F.col("ingestion_date") >= reload_from
        incoming = _filter_changed_items(
            stage_items(raw.filter(is_reloaded)), table.read().filter(is_reloaded)
        )
    upsert(
        table,
        with_item_day(incoming),
        "item_id",
        mark=next_high_water_mark(high_water_mark),
    )


def read_items(table: Table) -> DataFrame:
    """Read the stored items, excluding storage-only columns."""
    return table.read().select(*ITEM_COLUMNS)


def next_high_water_mark(current_mark: dt.date) -> Column:
    """Return an aggregate over the written items that gives the high-water mark to commit."""
    return F.expr(f"string(greatest(max(ingestion_date), DATE '{current_mark}'))")


def _filter_changed_items(items: DataFrame, stored: DataFrame) -> DataFrame:
    row_struct = F.struct(*ITEM_COLUMNS)
    joined = items.join(
        stored.select("item_id", row_struct.alias("stored")), "item_id", "left"
    )
    return joined.filter(~row_struct.eqNullSafe(F.col("stored"))).drop("stored")
