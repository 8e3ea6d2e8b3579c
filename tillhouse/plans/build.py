"""Build the models in dependency order, testing each before building its downstream models."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.models.histories import CUSTOMER_HISTORY, current_customers
from tillhouse.operators.joins import union_all
from tillhouse.plans.refresh import INCREMENTAL_MARTS
from tillhouse.plans.restage import INCREMENTAL_STAGING_MODELS, RawLoads
from tillhouse.plans.status import SKIPPED, BLOCKING_STATUSES, status_from_severities
from tillhouse.quality.model_tests import (
    RESULT_SCHEMA,
    ModelTestResult,
    run_tests,
    get_model_tests,
)
from tillhouse.session import create_small_df
from tillhouse.sources import Reader
from tillhouse.steps import side_by_side
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import JobRun, Warehouse

# All models in topological order, mapped to the upstream tables that must pass validation first.
MODEL_DEPENDENCIES = {
    "stg_customers": ("raw_customers",),
    "stg_products": ("raw_products",),
    "stg_orders": ("raw_orders",),
    "stg_order_items": ("raw_order_items",),
    "stg_competitor_prices": ("raw_competitor_prices",),
    "customer_history": ("raw_customers", "stg_customers"),
    "dim_customers": ("customer_history",),
    "dim_products": ("stg_products",),
    "fct_daily_sales": ("stg_order_items", "dim_products", "dim_customers"),
    "mart_order_status_daily": ("stg_orders",),
    "mart_price_gap": ("dim_products", "stg_competitor_prices"),
}
MODELS = tuple(MODEL_DEPENDENCIES)

# Models that are always rebuilt in full. Each function takes its upstreams in the order above.
FULL_REBUILD_MODELS = {
    "dim_customers": current_customers,
    "dim_products": lambda products: products.drop("ingestion_date"),
}


@dataclass(frozen=True)
class ModelResult:
    """The build status and test results of one model."""

    built: bool
    outcomes: Sequence[ModelTestResult] = ()

    @property
    def failing(self) -> list[ModelTestResult]:
        """The results of failed tests, regardless of severity."""
        return [test_result for test_result in self.outcomes if test_result.failures]

    @property
    def status(self) -> str:
        """'skipped' if not built, 'failed' or 'warned' by failed test severity, otherwise 'ok'."""
        return (
            status_from_severities({test_result.status for test_result in self.failing})
            if self.built
            else SKIPPED
        )


@dataclass(frozen=True)
class ModelBuilder:
    """Builds and tests the models for a single run.

    With ``blocking``, a failed error-severity test or load check skips all downstream models,
    while independent branches continue. With ``full_refresh``, every model is rebuilt from all
    loads. ``raw`` is an optional reader for raw tables stored outside the warehouse.
    """

    warehouse: Warehouse
    run: JobRun
    blocking: bool = True
    full_refresh: bool = False
    raw: Reader | None = None

    def run_all(
        self,
        models: Collection[str] = MODELS,
        ingest_futures: Mapping[str, Future] | None = None,
    ) -> dict[str, ModelResult]:
        """Build and test each of ``models`` once its dependencies finish, and save the results.

        ``ingest_futures`` are the raw loads in progress. Other upstream tables are read as stored.
        """
        selected = [model for model in MODELS if model in models]
        futures = dict(ingest_futures or {})
        with side_by_side(self.warehouse.spark) as submit:
            for model in selected:
                futures[model] = submit(self._redo, model, dict(futures))
        results = {model: futures[model].result() for model in selected}
        self._record(
            [
                test_result
                for result in results.values()
                for test_result in result.outcomes
            ]
        )
        return results

    def publish(self, model: str, df: DataFrame) -> DataFrame:
        """Overwrite a model with ``df``, test it, save the results, and return the stored rows."""
        published_df = self.warehouse.publish(model, df)
        self._record(self._test(model))
        return published_df

    def report(self, results: Mapping[str, ModelResult]) -> DataFrame:
        """Return each model's status and, if it was built, its row and failed test counts."""

        def summarize_model(model: str, result: ModelResult) -> DataFrame:
            df = (
                self.warehouse.read(model)
                if result.built
                else self.warehouse.spark.range(0)
            )
            return df.selectExpr(
                f"'{model}' AS model_name",
                f"'{result.status}' AS status",
                f"if({result.built}, count(*), NULL) AS row_count",
                f"if({result.built}, bigint({len(result.failing)}), NULL) AS failing_tests",
            )

        return union_all(
            [summarize_model(model, result) for model, result in results.items()]
        )

    def _redo(self, model: str, futures: Mapping[str, Future]) -> ModelResult:
        def wait_for(tables: Collection[str]) -> set[str]:
            return {
                futures[table].result().status for table in tables if table in futures
            }

        if (
            wait_for(MODEL_DEPENDENCIES[model]).intersection(BLOCKING_STATUSES)
            and self.blocking
        ):
            return ModelResult(built=False)
        self._write(model)
        wait_for([table for test in get_model_tests(model) for table in test.needs])
        return ModelResult(built=True, outcomes=self._test(model))

    def _write(self, model: str) -> None:
        table = self.warehouse.table(model)
        if model in FULL_REBUILD_MODELS:
            table.overwrite(
                FULL_REBUILD_MODELS[model](*map(self._read, MODEL_DEPENDENCIES[model]))
            )
        elif model in INCREMENTAL_MARTS:
            INCREMENTAL_MARTS[model](self.warehouse, self.full_refresh)
        else:
            raw_table, restage = INCREMENTAL_STAGING_MODELS[model]
            restage(table, self._loads(table, raw_table))

    def _loads(self, model: Table, raw_table: str) -> RawLoads:
        if self.raw:
            return RawLoads(partial(self.raw, raw_table))
        return RawLoads.unseen_by(
            model, self.warehouse.table(raw_table), self.full_refresh
        )

    def _read(self, upstream: str) -> DataFrame:
        if upstream == CUSTOMER_HISTORY.name:
            return CUSTOMER_HISTORY.read(self.warehouse.table(upstream), open_only=True)
        return self.warehouse.read(upstream)

    def _test(self, model: str) -> list[ModelTestResult]:
        """Run a model's tests, skipping any that reference a table that does not exist yet."""
        tests = [
            test
            for test in get_model_tests(model)
            if all(self.warehouse.table(name).exists() for name in test.needs)
        ]
        return run_tests(tests, self.warehouse.read, self.warehouse.failing_rows(model))

    def _record(self, test_results: Sequence[ModelTestResult]) -> None:
        results_df = create_small_df(
            self.warehouse.spark, [r.as_row() for r in test_results], RESULT_SCHEMA
        )
        self.warehouse.record("model_tests", self.run, results_df, "target")
