"""Invariants for any input: row order independence, gap-free histories and reconciled totals."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows
from tests.odd_rows import create_df, tables
from tillhouse.models.histories import CUSTOMER_HISTORY, PRODUCT_HISTORY
from tillhouse.models.marts import daily_sales
from tillhouse.models.staging import CUSTOMERS, ENTITIES, ITEMS, PRODUCTS


@pytest.fixture(scope="module", params=[1, 2])
def rows(request):
    return tables(seed=request.param)


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.model)
def test_staging_ignores_row_order_and_duplicates(spark, rows, entity):
    raw_rows = rows[entity.raw_table]
    shuffled_rows = random.Random(0).sample(raw_rows * 3, len(raw_rows) * 3)
    original_df, duplicated_df = (
        create_df(spark, entity.raw_table, data) for data in (raw_rows, shuffled_rows)
    )
    assert_same_rows(
        entity.staged(duplicated_df), collect_rows(entity.staged(original_df))
    )


@pytest.mark.parametrize(
    "history", [CUSTOMER_HISTORY, PRODUCT_HISTORY], ids=lambda h: h.name
)
def test_scd2_versions_are_contiguous_and_current_version_matches_staging(
    spark, rows, history
):
    entity = history.entity
    versions_by_key = defaultdict(list)
    raw_df = create_df(spark, entity.raw_table, rows[entity.raw_table])
    for version in collect_rows(history.of_loads(raw_df).orderBy("valid_from")):
        versions_by_key[version[entity.key]].append(version)
    staged_by_key = {
        row[entity.key]: row for row in collect_rows(entity.staged(raw_df))
    }

    assert versions_by_key.keys() == staged_by_key.keys()
    for key, versions in versions_by_key.items():
        for earlier, later in pairwise(versions):
            assert earlier["valid_from"] < earlier["valid_to"] == later["valid_from"]
            assert any(earlier[name] != later[name] for name in history.tracked)
        assert versions[-1]["valid_to"] is None
        assert all(
            versions[-1][name] == staged_by_key[key][name] for name in history.tracked
        )


def test_fact_totals_reconcile_with_staged_items(spark, rows):
    items_df, products_df, customers_df = (
        entity.staged(create_df(spark, entity.raw_table, rows[entity.raw_table]))
        for entity in (ITEMS, PRODUCTS, CUSTOMERS)
    )
    totals_df = daily_sales(items_df, products_df, customers_df).agg(
        F.sum("items_sold"), F.sum("units_sold")
    )
    assert totals_df.first() == items_df.agg(F.count("*"), F.sum("quantity")).first()
