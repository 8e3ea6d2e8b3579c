"""Data quality checks that flag problem rows in staging and record the reason."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import has_decimal_comma
from tillhouse.models.staging import ORDERS, PRODUCTS, Entity
from tillhouse.operators.joins import lookup_join

# The last comma is a decimal separator if followed by one or two digits and no further digit or dot.
_DECIMAL_COMMA = r",\d\d?[^\d.,]*\z"

# Conditions under which an item fails a blocking test on the staged items or the sales fact.
ITEM_FAILURE_CONDITIONS = {
    "undated": "item_ts IS NULL",
    "no_quantity": "quantity IS NULL",
    "no_price": "unit_price IS NULL",
    "negative_quantity": "quantity < 0",
    "negative_price": "unit_price < 0",
}


def with_foreign_key_flags(
    items: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Add ``known_product`` and ``known_customer`` flags showing whether each foreign key resolves."""
    items = lookup_join(
        items, products.selectExpr("product_id", "true AS known_product"), "product_id"
    )
    customer_keys = customers.selectExpr("customer_id", "true AS known_customer")
    return lookup_join(items, customer_keys, "customer_id").fillna(
        False, ["known_product", "known_customer"]
    )


def find_orphan_items(
    items: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return one row per item and unmatched non-null foreign key, scanning the items once."""
    unpivot_expr = """
        stack(2, 'product_id', product_id, known_product,
                 'customer_id', customer_id, known_customer)
        AS (column_name, missing_id, known)
    """
    foreign_keys = with_foreign_key_flags(items, products, customers).selectExpr(
        "item_id", unpivot_expr
    )
    return foreign_keys.filter("missing_id IS NOT NULL AND NOT known").drop("known")


def with_failure_reasons(items: DataFrame) -> DataFrame:
    """Add a ``reasons`` column of comma-separated failure reasons; an empty string for valid items."""
    reasons = [
        F.when(F.expr(condition), name)
        for name, condition in ITEM_FAILURE_CONDITIONS.items()
    ]
    return items.withColumn("reasons", F.concat_ws(",", *reasons))


def find_misparsed_prices(raw_products: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Return staged list and order prices that lost a minus sign or decimal comma during parsing."""
    products = _find_misparsed_values(
        PRODUCTS, raw_products, "list_price", has_decimal_comma("list_price")
    )
    return products.unionByName(
        _find_misparsed_values(ORDERS, raw_orders, "unit_price", F.lit(False))
    )


def _find_misparsed_values(
    entity: Entity, raw: DataFrame, column: str, is_comma_parsed: Column
) -> DataFrame:
    raw_text = F.col(column)
    reason = F.when(raw_text.contains("-"), "sign_lost").when(
        raw_text.rlike(_DECIMAL_COMMA) & ~is_comma_parsed, "comma_lost"
    )
    return (
        entity.winners(raw)
        .select(
            F.lit(entity.model).alias("model_name"),
            F.col(entity.key).alias("key_value"),
            reason.alias("reason"),
            raw_text.alias("raw_text"),
            entity.typing[column](column).alias("staged_price"),
        )
        .filter("reason IS NOT NULL AND staged_price IS NOT NULL")
    )
