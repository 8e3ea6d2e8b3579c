"""SCD Type 2 histories for customers and products, and the customer dimension."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.models.staging import CUSTOMERS, PRODUCTS, Entity
from tillhouse.operators.history import (
    OPEN_PARTITION,
    replay_history,
    build_scd2_versions,
)
from tillhouse.storage.table import Table

# The daily job runs at 06:00 in São Paulo.
RUN_TIME_UTC = dt.time(9)


@dataclass(frozen=True)
class HistoryModel:
    """SCD Type 2 model for ``entity``.

    A change in a ``tracked`` column opens a new version. ``carried`` columns are stored with each
    version but excluded from change detection.

    Each load is treated as a separate run at ``run_time`` UTC on its ingestion date. Keys missing
    from a load keep their staged values, so only the load's own deduplicated rows can cause
    changes, and any number of loads can be applied in one pass.
    """

    name: str
    entity: Entity
    tracked: tuple[str, ...]
    carried: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The entity columns stored in each version, in schema order."""
        version_columns = (self.entity.key, *self.tracked, *self.carried)
        return [name for name in self.entity.columns if name in version_columns]

    def of_loads(self, raw: DataFrame, run_time: dt.time = RUN_TIME_UTC) -> DataFrame:
        """Build the full history from the loads in ``raw`` without writing it."""
        return build_scd2_versions(
            self._sightings(raw, run_time), self.entity.key, self.tracked
        )

    def apply_loads(
        self,
        table: Table,
        raw: DataFrame,
        run_time: dt.time = RUN_TIME_UTC,
        reload_from: dt.date | None = None,
        **notes: object,
    ) -> None:
        """Incrementally update the stored history with loads newer than the last one applied.

        If loads on or after ``reload_from`` were replaced, removed or arrived late, the history is
        replayed from that date, and ``raw`` must contain all loads from then on. In both cases the
        result matches a full rebuild with ``of_loads``.
        """
        last_applied = table.notes().get("last_load")
        next_date = (
            dt.date.fromisoformat(last_applied) + dt.timedelta(days=1)
            if last_applied
            else dt.date.min
        )
        start_date = min(reload_from or next_date, next_date)
        pending = raw.filter(f"ingestion_date >= DATE '{start_date}'")
        last_load = pending.agg(F.expr("string(max(ingestion_date))")).first()[0]
        if last_load or start_date < next_date or not table.exists():
            start_ts = dt.datetime.combine(start_date, dt.time())
            snapshots = self._sightings(pending, run_time)
            notes["last_load"] = last_load or last_applied
            replay_history(
                table, start_ts, snapshots, self.entity.key, self.tracked, **notes
            )

    def apply_snapshot(
        self, table: Table, staged: DataFrame, run_at: dt.datetime
    ) -> None:
        """Apply a staged snapshot at ``run_at`` UTC, following or replacing the latest run."""
        if str(run_at.date()) < (last_applied := table.notes().get("last_load") or ""):
            raise ValueError(
                f"the history has seen {last_applied}; replay the loads since {run_at}"
            )
        valid_from = F.expr(f"TIMESTAMP '{run_at.isoformat()}' AS valid_from")
        snapshot = staged.select(*self.columns, valid_from)
        run_date = str(run_at.date())
        replay_history(
            table, run_at, snapshot, self.entity.key, self.tracked, last_load=run_date
        )

    def read(self, table: Table, open_only: bool = False) -> DataFrame:
        """Read the stored versions, or only the current ones if ``open_only`` is set."""
        stored = table.read([OPEN_PARTITION] if open_only else None)
        return stored.select(*self.columns, "valid_from", "valid_to")

    def _sightings(self, raw: DataFrame, run_time: dt.time) -> DataFrame:
        valid_from = F.expr(
            f"timestamp(ingestion_date) + INTERVAL '{run_time}' HOUR TO SECOND AS valid_from"
        )
        return self.entity.staged_by_load(raw).select(*self.columns, valid_from)


CUSTOMER_HISTORY = HistoryModel(
    "customer_history",
    CUSTOMERS,
    tracked=("city", "customer_name", "email", "segment", "state_code"),
    carried=("tax_id", "signup_date"),
)
# Customer history in which consecutive versions with the same segment are merged.
SEGMENT_HISTORY = HistoryModel("segment_history", CUSTOMERS, tracked=("segment",))
PRODUCT_HISTORY = HistoryModel(
    "product_price_history", PRODUCTS, tracked=("category", "list_price", "active")
)


def current_customers(history: DataFrame) -> DataFrame:
    """Build the customer dimension from each customer's current version and its start time."""
    current = history.filter("valid_to IS NULL").drop("valid_to")
    return current.withColumnRenamed("valid_from", "valid_since")
