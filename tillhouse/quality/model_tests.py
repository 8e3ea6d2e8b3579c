"""Data tests for the staging and mart models. Each test queries for rows that violate a rule."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.quality import ERROR, WARN
from tillhouse.sources import Reader
from tillhouse.storage.table import Table

log = logging.getLogger(__name__)

# The order statuses that the feed is known to use.
ACCEPTED_STATUSES = ("pago", "pendente", "cancelado", "reembolsado")

_IS_NEGATIVE = "quantity < 0 OR unit_price < 0"

RESULT_SCHEMA = (
    "test_name string, target string, severity string, failures bigint, status string"
)


def find_duplicate_values(
    df: DataFrame, column: str, count: str = "row_count"
) -> DataFrame:
    """Return the duplicated non-null values in ``column``, with their row counts."""
    counts = (
        df.filter(f"{column} IS NOT NULL")
        .groupBy(column)
        .agg(F.count("*").alias(count))
    )
    return counts.filter(f"{count} > 1")


def find_unaccepted_values(
    df: DataFrame, column: str, accepted_values: Sequence[str], count: str = "row_count"
) -> DataFrame:
    """Return the non-null values not in ``accepted_values``, with their row counts."""
    return (
        df.filter(~F.col(column).isin(*accepted_values))
        .groupBy(column)
        .agg(F.count("*").alias(count))
    )


def find_negative_items(items: DataFrame) -> DataFrame:
    """Return items with a negative quantity or unit price."""
    return items.filter(_IS_NEGATIVE).select("item_id", "quantity", "unit_price")


@dataclass(frozen=True)
class ModelTest:
    """A data test on one model, defined by a SQL failure predicate or a query for failing values.

    A predicate can reference ``in_<table>`` for each table in ``needs``. That column is null when
    the row's foreign key has no match in the table.
    """

    name: str
    model: str
    column: str | None
    severity: str
    failing: str | Callable[[DataFrame], DataFrame]
    needs: tuple[str, ...] = ()

    @property
    def target(self) -> str:
        """The model or qualified column under test."""
        return f"{self.model}.{self.column}" if self.column else self.model

    @property
    def labels(self) -> tuple[str, str]:
        """SQL expressions for the ``test_name`` and ``target`` columns of a failing row."""
        return f"'{self.name}' AS test_name", f"'{self.target}' AS target"

    def __str__(self) -> str:
        return f"{self.name} on {self.target}"


@dataclass(frozen=True)
class ModelTestResult:
    """A test and its number of failing rows."""

    test: ModelTest
    failures: int

    @property
    def status(self) -> str:
        """The test's severity if any rows failed, otherwise 'pass'."""
        return self.test.severity if self.failures else "pass"

    def as_row(self) -> dict:
        """Return the result as a dict matching ``RESULT_SCHEMA``."""
        return {
            "test_name": self.test.name,
            "target": self.test.target,
            "severity": self.test.severity,
            "failures": self.failures,
            "status": self.status,
        }


def _not_null_test(model: str, column: str) -> ModelTest:
    return ModelTest("not_null", model, column, ERROR, f"{column} IS NULL")


def _unique_test(
    model: str, column: str, name: str = "unique", severity: str = ERROR
) -> ModelTest:
    return ModelTest(
        name, model, column, severity, lambda df: find_duplicate_values(df, column)
    )


def _primary_key_tests(model: str, column: str) -> tuple[ModelTest, ModelTest]:
    return _unique_test(model, column), _not_null_test(model, column)


def _item_relationship_test(column: str, parent_model: str) -> ModelTest:
    failure_predicate = f"{column} IS NOT NULL AND in_{parent_model} IS NULL"
    return ModelTest(
        "relationships",
        "stg_order_items",
        column,
        WARN,
        failure_predicate,
        (parent_model,),
    )


# Known source data issues only warn; treating them as errors would block every build.
TESTS = (
    *_primary_key_tests("stg_customers", "customer_id"),
    _unique_test("stg_customers", "tax_id", "shared_tax_id", WARN),
    *_primary_key_tests("stg_products", "product_id"),
    _not_null_test("stg_products", "list_price"),
    *_primary_key_tests("stg_orders", "order_id"),
    ModelTest(
        "accepted_values",
        "stg_orders",
        "status",
        WARN,
        lambda orders: find_unaccepted_values(orders, "status", ACCEPTED_STATUSES),
    ),
    *_primary_key_tests("stg_order_items", "item_id"),
    ModelTest("non_negative", "stg_order_items", None, ERROR, _IS_NEGATIVE),
    _item_relationship_test("product_id", "stg_products"),
    _item_relationship_test("customer_id", "stg_customers"),
    _not_null_test("stg_competitor_prices", "price"),
    *_primary_key_tests("dim_customers", "customer_id"),
    *_primary_key_tests("dim_products", "product_id"),
    _not_null_test("fct_daily_sales", "sale_date"),
    _not_null_test("fct_daily_sales", "revenue"),
    _not_null_test("mart_order_status_daily", "order_date"),
    _not_null_test("mart_price_gap", "category"),
)


def get_model_tests(model: str) -> list[ModelTest]:
    """Return the tests defined for a model."""
    return [test for test in TESTS if test.model == model]


def find_failing_rows(tests: Sequence[ModelTest], read_table: Reader) -> DataFrame:
    """Return the failing rows for one model's tests. All row-level predicates share a single scan."""
    df = read_table(tests[0].model)
    row_tests = [test for test in tests if isinstance(test.failing, str)]
    failure_dfs = [
        t.failing(df).selectExpr(*t.labels, "*") for t in tests if t not in row_tests
    ]
    if row_tests:
        flagged_df = df
        for test in row_tests:
            for parent_model in test.needs:
                parent_keys = (
                    read_table(parent_model)
                    .selectExpr(test.column, f"true AS in_{parent_model}")
                    .distinct()
                )
                flagged_df = lookup_join(flagged_df, parent_keys, test.column)
        label_structs = (
            f"if({t.failing}, struct({', '.join(t.labels)}), NULL)" for t in row_tests
        )
        invalid_df = flagged_df.filter(
            " OR ".join(f"({test.failing})" for test in row_tests)
        )
        labels_expr = f"inline(array_compact(array({', '.join(label_structs)})))"
        failure_dfs.append(invalid_df.selectExpr(labels_expr, *df.columns))
    return union_all(failure_dfs)


def run_tests(
    tests: Sequence[ModelTest], read_table: Reader, failures_table: Table
) -> list[ModelTestResult]:
    """Run a model's tests, storing and counting the failing rows in a single write."""
    if not tests:
        return []
    metrics = {
        str(test): F.expr(
            f"count_if(test_name = '{test.name}' AND target = '{test.target}')"
        )
        for test in tests
    }
    failures_table.overwrite(find_failing_rows(tests, read_table), **metrics)
    failure_counts = failures_table.notes()
    results = [ModelTestResult(test, failure_counts[str(test)]) for test in tests]
    for result in results:
        if result.failures:
            log.warning(
                "%s: %s has %d failures", result.status, result.test, result.failures
            )
    return results
