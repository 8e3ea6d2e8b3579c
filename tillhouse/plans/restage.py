"""Incrementally update the models built from raw tables, skipping already processed loads.

Every load is a full extract, so reprocessing all of them would get more expensive each day.
Instead, each model checkpoints its raw table's version, and the next run finds the loads changed
since then. The result matches a full rebuild whether loads were added, late, replaced or removed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Set
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.models.histories import CUSTOMER_HISTORY
from tillhouse.models.items import (
    get_high_water_mark,
    next_high_water_mark,
    with_item_day,
)
from tillhouse.models.staging import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PRODUCTS,
    Entity,
    stage_offers,
    with_order_day,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import latest_row_per_key
from tillhouse.operators.upsert import upsert
from tillhouse.session import materialize
from tillhouse.storage.table import Table

_LOADS_VERSION_KEY = "loads_version"

# Fraction of raw rows sampled to detect partitions too large for a single write task.
_LAYOUT_SAMPLE_FRACTION = 0.01


@dataclass(frozen=True)
class RawLoads:
    """A raw table's loads and their changes since a model was last written.

    ``read`` returns all rows, or only those for the given dates. ``changed`` holds the dates that
    gained or lost rows, or None if a full refresh is required. ``replaced`` is the subset of those
    dates that the model has processed before.
    """

    read: Callable[..., DataFrame]
    version: int = 0
    dates: Set[str] = frozenset()
    changed: Set[str] | None = None
    replaced: Set[str] = frozenset()

    @classmethod
    def unseen_by(
        cls, model: Table, raw_table: Table, full_refresh: bool = False
    ) -> RawLoads:
        """Return a raw table's loads, with the changes since the model's last processed version."""
        last_version = model.notes().get(_LOADS_VERSION_KEY, 0)
        if full_refresh or not raw_table.remembers(last_version):
            return cls(raw_table.read, raw_table.version(), raw_table.partitions())
        changed = raw_table.changed_partitions(last_version)
        replaced = changed & raw_table.partitions(last_version)
        return cls(
            raw_table.read,
            raw_table.version(),
            raw_table.partitions(),
            changed,
            replaced,
        )

    @property
    def seen(self) -> dict[str, int]:
        """The commit metadata a model writes to mark these loads as processed."""
        return {_LOADS_VERSION_KEY: self.version}


def _restage_entity(
    entity: Entity,
    table: Table,
    loads: RawLoads,
    with_day: Callable[[DataFrame], DataFrame] = lambda df: df,
    **notes: object,
) -> None:
    """Upsert changed loads, ordering by ingestion date so late data cannot overwrite newer rows."""

    def cast_columns(raw_df: DataFrame) -> DataFrame:
        return with_day(entity.typed(raw_df, "ingestion_date"))

    def stage_rows(raw_df: DataFrame) -> DataFrame:
        return cast_columns(entity.winners(raw_df))

    if loads.changed is None:
        raw_df = loads.read()
        sample_df = cast_columns(raw_df.sample(_LAYOUT_SAMPLE_FRACTION, seed=0))
        table.overwrite(stage_rows(raw_df), sample_df, **loads.seen, **notes)
        return
    incoming_df = stage_rows(loads.read(loads.changed))
    delete_keys = None
    if loads.replaced:
        stale_df = table.read().filter(
            F.col("ingestion_date").isin(_as_dates(loads.replaced))
        )
        corrections = materialize(
            _find_corrections(stale_df, incoming_df, entity.key), "corrections"
        )
        if corrections.isEmpty():
            table.note(**loads.seen)
            return
        incoming_df = _with_fallbacks(corrections, entity.key, loads, stage_rows)
        delete_keys = corrections.filter("stored_date IS NOT NULL").select(entity.key)
    upsert(
        table,
        incoming_df,
        entity.key,
        ["ingestion_date"],
        delete_keys,
        **loads.seen,
        **notes,
    )


def _find_corrections(
    stale_df: DataFrame, incoming_df: DataFrame, key: str
) -> DataFrame:
    """Return keys whose stored and incoming rows differ, with ``incoming`` and ``stored_date``."""
    row_struct = F.struct(*incoming_df.columns)
    stored_df = stale_df.select(key, row_struct.alias("stored"))
    return (
        stored_df.join(
            incoming_df.select(key, row_struct.alias("incoming")), key, "full"
        )
        .filter("stored IS DISTINCT FROM incoming")
        .selectExpr(key, "incoming", "stored.ingestion_date AS stored_date")
    )


def _with_fallbacks(
    corrections: DataFrame,
    key: str,
    loads: RawLoads,
    stage_rows: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the incoming rows, falling back to earlier loads for keys dropped from their load."""
    incoming_df = corrections.filter("incoming IS NOT NULL").select("incoming.*")
    dropped_df = corrections.filter(
        "incoming IS NULL OR incoming.ingestion_date < stored_date"
    )
    min_key, max_key = dropped_df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return incoming_df
    earlier_dates = {
        date for date in loads.dates - loads.changed if date < max(loads.replaced)
    }
    candidates_df = loads.read(earlier_dates).filter(
        F.col(key).between(min_key, max_key)
    )
    fallback_df = stage_rows(
        lookup_join(candidates_df, dropped_df.select(key), key, "left_semi")
    )
    return latest_row_per_key(
        incoming_df.unionByName(fallback_df), [key], ["ingestion_date"]
    )


def _as_dates(partitions: Set[str]) -> list[dt.date]:
    return sorted(map(dt.date.fromisoformat, partitions))


def _restage_items(table: Table, loads: RawLoads) -> None:
    _restage_entity(
        ITEMS,
        table,
        loads,
        with_item_day,
        mark=next_high_water_mark(get_high_water_mark(table)),
    )


def _restage_offers(table: Table, loads: RawLoads) -> None:
    if loads.changed is None:
        table.overwrite(stage_offers(loads.read()), **loads.seen)
    else:
        table.replace(
            stage_offers(loads.read(loads.changed)), loads.changed, **loads.seen
        )


def _replay_customer_history(table: Table, loads: RawLoads) -> None:
    if loads.changed is None:
        # History that predates the oldest retained load cannot be rebuilt.
        start_date, raw_df = (
            min(_as_dates(loads.dates), default=dt.date.min),
            loads.read(),
        )
    else:
        start_date = min(_as_dates(loads.changed), default=dt.date.max)
        raw_df = loads.read({date for date in loads.dates if date >= str(start_date)})
    CUSTOMER_HISTORY.apply_loads(table, raw_df, reload_from=start_date, **loads.seen)


# Incremental staging models, mapped to (source raw table, update function).
INCREMENTAL_STAGING_MODELS = {
    "stg_customers": ("raw_customers", partial(_restage_entity, CUSTOMERS)),
    "stg_products": ("raw_products", partial(_restage_entity, PRODUCTS)),
    "stg_orders": (
        "raw_orders",
        partial(_restage_entity, ORDERS, with_day=with_order_day),
    ),
    "stg_order_items": ("raw_order_items", _restage_items),
    "stg_competitor_prices": ("raw_competitor_prices", _restage_offers),
    "customer_history": ("raw_customers", _replay_customer_history),
}
