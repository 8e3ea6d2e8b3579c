"""Build a sales fact table that is validated before publishing rather than after."""

from pyspark.sql import DataFrame

from tillhouse.models.marts import daily_sales
from tillhouse.quality.findings import with_failure_reasons
from tillhouse.quality.model_tests import run_tests, get_model_tests
from tillhouse.session import cached
from tillhouse.storage.warehouse import Warehouse


def publish_validated_sales(
    warehouse: Warehouse, items: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Quarantine invalid items with their failure reasons and publish the fact from valid items.

    If the fact still fails a test, raise ``ValueError`` and leave the published table unchanged.
    """
    flagged_df = with_failure_reasons(items)
    table_name = "fct_sales_validated"
    warehouse.table("item_quarantine").overwrite(flagged_df.filter("reasons != ''"))
    with cached(
        daily_sales(flagged_df.filter("reasons = ''"), products, customers)
    ) as fact_df:
        tests = get_model_tests("fct_daily_sales")
        test_results = run_tests(
            tests, lambda _: fact_df, warehouse.failing_rows(table_name)
        )
        if failed_tests := [
            str(result.test) for result in test_results if result.failures
        ]:
            raise ValueError(
                f"the validated sales fact fails its tests: {failed_tests}"
            )
        return warehouse.publish(table_name, fact_df)
