"""Tests that sketches stay within error bounds and models beat their baselines on holdout data."""

import bisect
import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.comparing import DuckDBOracle, assert_same_rows, read_rows, collect_rows
from tillhouse.jobs import quality, reports
from tillhouse.jobs.shop import ShopDataset
from tillhouse.learning import forecast, labels


@pytest.fixture(params=["odd_dir", "larger_sample_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def gain_over_majority_baseline(rows, label_col, prediction_col):
    holdout = [row for row in rows if row["held_out"] and row[label_col] is not None]
    majority_count = Counter(row[label_col] for row in holdout).most_common(1)[0][1]
    return (
        sum(row[label_col] == row[prediction_col] for row in holdout) - majority_count
    ) / len(holdout)


def assert_predicts_trained_labels(rows, label_col, prediction_col):
    training_labels = {row[label_col] for row in rows if not row["held_out"]} - {None}
    assert {row[prediction_col] for row in rows} <= training_labels


def test_approx_hot_keys_within_error_bounds(spark, folder):
    items = read_rows(folder, "raw_order_items")
    columns = ("customer_id", "product_id")
    exact_counts = Counter(
        (c, item[c]) for item in items for c in columns if item[c] is not None
    )
    hot_keys = collect_rows(quality.approx_hot_keys(spark, folder))
    reported = {(row["column_name"], row["key_value"]): row for row in hot_keys}
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * len(items)
    } <= reported.keys()
    for key, row in reported.items():
        assert (
            exact_counts[key]
            >= 0.005 * len(items)
            >= abs(row["approx_rows"] - exact_counts[key])
        )
        assert row["total_rows"] == len(items)


def test_approx_sales_reach_within_error_bounds(spark, folder):
    items_by_group = defaultdict(list)
    for item in DuckDBOracle(folder).stated("labelled_items"):
        if item["sale_month"]:
            items_by_group[item["sale_month"], item["category"]].append(item)
    estimates = collect_rows(reports.approx_sales_reach(spark, folder))
    assert len(estimates) == len(items_by_group)
    for row in estimates:
        items = items_by_group[row["sale_month"], row["category"]]
        assert row["items_sold"] == len(items)
        for entity in ("product", "customer"):
            exact = len({item[f"{entity}_id"] for item in items} - {None})
            assert abs(row[f"approx_{entity}s"] - exact) <= (
                max(2, 0.05 * exact) if exact else 0
            )


def test_approx_price_quantiles_within_error_bounds(spark, folder):
    oracle = DuckDBOracle(folder)
    prices_by_group = defaultdict(list)
    items = oracle.stated("stg_order_items")
    products = oracle.stated("dim_products")
    categories = {product["product_id"]: product["category"] for product in products}
    observations = [
        *(("paid", categories.get(i["product_id"]), i["unit_price"]) for i in items),
        *(("list", p["category"], p["list_price"]) for p in products),
        *(
            ("competitor", o["category"], o["price"])
            for o in oracle.stated("stg_competitor_prices")
        ),
    ]
    for source, category, price in observations:
        if category is not None and price is not None:
            bisect.insort(prices_by_group[source, category], float(price))
    quantiles = collect_rows(reports.approx_price_quantiles(spark, folder))
    assert len(quantiles) == len(prices_by_group)
    for row in quantiles:
        prices = prices_by_group[row["price_source"], row["category"]]
        assert (
            row["price_count"] == len(prices) and row["p10"] <= row["p50"] <= row["p90"]
        )
        for quantile, column in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            ranks = [
                rank for rank, price in enumerate(prices, 1) if price == row[column]
            ]
            assert (
                min(abs(rank - quantile * len(prices)) for rank in ranks)
                <= 0.01 * len(prices) + 1
            )


def test_offer_category_predictions(spark, folder):
    rows = collect_rows(reports.learn_offer_category(spark, folder))
    assert_predicts_trained_labels(rows, "known_category", "predicted_category")
    if len(rows) > 250:
        assert (
            gain_over_majority_baseline(rows, "known_category", "predicted_category")
            >= 0.2
        )
    for row in rows:
        del row["predicted_category"]
    assert_same_rows(rows, DuckDBOracle(folder).stated("offer_name_labels"))


def test_customer_segment_predictions(spark, folder):
    rows = collect_rows(reports.learn_customer_segment(spark, folder))
    assert_predicts_trained_labels(rows, "known_segment", "predicted_segment")
    if len(rows) > 500:
        assert (
            gain_over_majority_baseline(rows, "known_segment", "predicted_segment")
            >= 0.15
        )
    for row in rows:
        del row["predicted_segment"]
    assert_same_rows(rows, DuckDBOracle(folder).stated("buyer_labels"))


def test_holdout_labels_do_not_leak_into_segment_predictions(spark, larger_sample_dir):
    shop = ShopDataset(spark, larger_sample_dir)
    masked_segment = F.expr("if(customer_id % 5 = 0, 'x', segment)")
    relabelled_df = shop.customers().withColumn("segment", masked_segment)
    original_predictions, relabelled_predictions = (
        collect_rows(
            labels.predict_customer_segments(customers_df, shop.items()).drop(
                "known_segment"
            )
        )
        for customers_df in (shop.customers(), relabelled_df)
    )
    assert_same_rows(original_predictions, relabelled_predictions)


def test_forecast(spark, folder):
    rows = collect_rows(reports.forecast_category_units(spark, folder))
    forecasts = [row.pop("forecast_units") for row in rows]
    assert_same_rows(rows, DuckDBOracle(folder).stated("forecast_baseline"))
    assert all(0 <= units < float("inf") for units in forecasts)
    if len(rows) > 200:
        abs_error = sum(
            abs(units - row["actual_units"]) for units, row in zip(forecasts, rows)
        )
        assert abs_error <= 0.95 * sum(
            abs(row["naive_units"] - row["actual_units"]) for row in rows
        )


def test_forecast_fits_trend_and_weekly_seasonality_ignoring_outliers(spark):
    train_start = dt.date(2025, 1, 1)
    train_end = dt.date(2025, 6, 16)
    quantity_expr = (
        "(1000 + 2 * id) * if(id % 7 = 3, 2, 1) * if(id IN (20, 150, 160), 3, 1)"
    )
    items_df = spark.range(200).selectExpr(
        "1 AS product_id",
        f"DATE '{train_start}' + int(id) AS item_ts",
        f"{quantity_expr} AS quantity",
    )
    products_df = spark.sql("SELECT 1 AS product_id, 'a' AS category")
    rows = collect_rows(
        forecast.forecast_units(items_df, products_df, train_start, train_end)
    )
    assert len(rows) == forecast.HORIZON_DAYS
    assert all(
        r["forecast_units"] == pytest.approx(r["actual_units"], rel=0.02) for r in rows
    )


def test_future_sales_do_not_leak_into_forecast(spark, larger_sample_dir):
    shop = ShopDataset(spark, larger_sample_dir)
    train_window = (dt.date(2025, 1, 1), dt.date(2025, 6, 16))
    all_data_forecast, train_only_forecast = (
        collect_rows(
            forecast.forecast_units(items_df, shop.products(), *train_window).drop(
                "actual_units"
            )
        )
        for items_df in (shop.items(), shop.items().filter("item_ts < '2025-06-17'"))
    )
    assert_same_rows(all_data_forecast, train_only_forecast)
