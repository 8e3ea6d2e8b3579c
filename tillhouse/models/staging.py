"""Staging models that produce one cleaned, typed row per business key.

Whole rows are deduplicated on their raw values before casting, so values from different rows are
never mixed and discarded duplicates are never parsed.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import lenient_price, localized_price, strict_price
from tillhouse.functions.text import cleaned, flag
from tillhouse.functions.times import iso_date, iso_instant
from tillhouse.operators.ranking import latest_row_per_key
from tillhouse.schemas import RAW_SCHEMAS
from tillhouse.session import built_once

# Fallback for customers without a segment.
DEFAULT_SEGMENT = "nao_informado"


@dataclass(frozen=True, eq=False)
class Entity:
    """Staging rules for one raw table.

    Deduplication keeps each key's row from the latest load, breaking ties by the greatest raw
    ``recency`` strings, then the greatest raw values in schema order. The last rule makes the
    result independent of row order. ``typing`` maps a column to the function that cleans and
    casts it.
    """

    model: str
    raw_table: str
    key: str
    typing: Mapping[str, Callable[[str], Column]]
    recency: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The source columns in schema order."""
        return list(RAW_SCHEMAS[self.raw_table])

    @property
    def tie_break(self) -> list[str]:
        """The tie-breaker columns for rows with the same ingestion date and recency."""
        return [name for name in self.columns if name not in (self.key, *self.recency)]

    @property
    def rank(self) -> list[str]:
        """The sort columns for deduplication, in order of precedence."""
        return ["ingestion_date", *self.recency, *self.tie_break]

    @property
    def staged_rank(self) -> list[str]:
        """The ``rank`` column names for rows that contain both raw and typed values."""
        return [f"raw_{name}" if name in self.typing else name for name in self.rank]

    @built_once
    def typed_columns(self) -> list[Column]:
        """Return expressions that clean and cast the source columns, in schema order."""
        return [self.typing.get(name, F.col)(name).alias(name) for name in self.columns]

    def winners(self, raw: DataFrame) -> DataFrame:
        """Deduplicate raw rows, keeping the latest for each non-null key."""
        return latest_row_per_key(
            raw.filter(f"{self.key} IS NOT NULL"), [self.key], self.rank
        )

    def typed(self, raw: DataFrame, *extra_cols: str | Column) -> DataFrame:
        """Clean and cast the source columns, then append ``extra_cols``."""
        return raw.select(*self.typed_columns(), *extra_cols)

    def staged(self, raw: DataFrame) -> DataFrame:
        """Return one typed row per key across all loads."""
        return self.typed(self.winners(raw))

    def staged_by_load(self, raw: DataFrame) -> DataFrame:
        """Return one typed row per key and load, including its ``ingestion_date``."""
        keyed = raw.filter(f"{self.key} IS NOT NULL")
        deduplicated = latest_row_per_key(
            keyed, [self.key, "ingestion_date"], self.rank[1:]
        )
        return self.typed(deduplicated, "ingestion_date")

    def staged_with_rank(self, raw: DataFrame) -> DataFrame:
        """Stage rows, keeping the ``staged_rank`` columns to deduplicate against later arrivals."""
        raw_cols = (F.col(name).alias(f"raw_{name}") for name in self.typing)
        return self.typed(self.winners(raw), "ingestion_date", *raw_cols)


CUSTOMERS = Entity(
    "stg_customers",
    "raw_customers",
    key="customer_id",
    recency=("signup_date",),
    typing={
        "customer_name": cleaned,
        "tax_id": cleaned,
        "email": lambda column: F.lower(cleaned(column)),
        "city": cleaned,
        "state_code": lambda column: F.upper(cleaned(column)),
        "signup_date": iso_date,
        "segment": lambda column: F.coalesce(cleaned(column), F.lit(DEFAULT_SEGMENT)),
    },
)
PRODUCTS = Entity(
    "stg_products",
    "raw_products",
    key="product_id",
    typing={
        "product_name": cleaned,
        "category": cleaned,
        "list_price": localized_price,
        "active": flag,
    },
)
ORDERS = Entity(
    "stg_orders",
    "raw_orders",
    key="order_id",
    recency=("updated_at",),
    typing={
        "unit_price": lenient_price,
        "status": lambda column: F.lower(cleaned(column)),
        "order_ts": iso_instant,
        "updated_at": iso_instant,
    },
)
ITEMS = Entity(
    "stg_order_items",
    "raw_order_items",
    key="item_id",
    typing={"item_ts": iso_instant, "unit_price": strict_price},
)
ENTITIES = (CUSTOMERS, PRODUCTS, ORDERS, ITEMS)


def with_order_day(orders: DataFrame) -> DataFrame:
    """Add the ``order_date`` partition column: the UTC date, or null if ``order_ts`` is null."""
    return orders.withColumn("order_date", F.to_date("order_ts"))


def stage_offers(raw: DataFrame) -> DataFrame:
    """Filter scraped offers to finite prices and clean their category. Duplicates are kept."""
    is_finite = "abs(price) < double('infinity')"
    return raw.filter(is_finite).withColumn("category", cleaned("category"))
