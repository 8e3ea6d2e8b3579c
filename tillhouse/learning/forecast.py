"""Forecast daily units as each category's level times shop-wide weekly seasonality and trend.

Levels and weekday factors are medians, and the trend fit excludes outlier days, so promotions don't
inflate the forecast. Seasonality and trend are pooled because small categories lack enough data.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.models.marts import with_category
from tillhouse.session import materialize

HORIZON_DAYS = 14
LEVEL_DAYS = 84

# Days with sales outside these multiples of the weekday median are treated as outliers.
NORMAL_DAY_BOUNDS = (0.5, 1.5)

# Lower bound on the trend multiplier, as a fraction of typical sales.
MIN_TREND = 0.1


def forecast_units(
    items: DataFrame,
    products: DataFrame,
    train_start: dt.date,
    train_end: dt.date,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Fit on sales from ``train_start`` to ``train_end`` and forecast the next ``horizon_days``.

    The result also includes actual units sold and a seasonal naive baseline: the units sold on the
    same weekday in the last training week.
    """
    forecast_end = train_end + dt.timedelta(horizon_days)
    series = materialize(
        _aggregate_daily_units(items, products, train_start, train_end, forecast_end),
        "daily-units",
    )
    series = series.withColumn("age", F.datediff(F.lit(train_end), "sale_date"))

    # Each window partition below holds at most one row per day of the period.
    daily_totals = (
        series.filter("age >= 0")
        .groupBy("age", "weekday")
        .agg(F.expr("sum(units) AS units"))
    )
    weekday_median = F.median("units").over(Window.partitionBy("weekday"))
    # Add-one smoothing keeps the factors positive when a weekday's median is zero.
    daily_totals = daily_totals.withColumn(
        "factor", F.greatest(weekday_median, F.lit(0.0)) + 1
    )
    weekday_factors = daily_totals.select("weekday", "factor").distinct()
    expected_total = F.col("factor") * _fit_trend(daily_totals)

    recent_share = F.when(
        F.col("age").between(0, LEVEL_DAYS - 1), F.col("units") / expected_total
    )
    level = F.greatest(
        F.median(recent_share).over(Window.partitionBy("category")), F.lit(0.0)
    )
    last_week_units = F.expr("max(if(age BETWEEN 0 AND 6, units, NULL))")
    return (
        series.join(F.broadcast(weekday_factors), "weekday", "left")
        .select(
            "category",
            "sale_date",
            F.col("units").alias("actual_units"),
            last_week_units.over(Window.partitionBy("category", "weekday")).alias(
                "naive_units"
            ),
            F.round(F.zeroifnull(level * expected_total), 2).alias("forecast_units"),
        )
        .filter(f"sale_date > DATE '{train_end}'")
    )


def _fit_trend(daily_totals: DataFrame) -> Column:
    """Fit a linear trend over ``age`` to deseasonalized daily sales, excluding outliers."""
    deseasonalized = F.col("units") / F.col("factor")
    regression_aggs = (
        F.regr_intercept(deseasonalized, "age"),
        F.regr_slope(deseasonalized, "age"),
    )
    intercept, slope = (
        daily_totals.filter(deseasonalized.between(*NORMAL_DAY_BOUNDS))
        .agg(*regression_aggs)
        .first()
    )
    if slope is None:
        return F.lit(1.0)
    # Round the coefficients so that floating-point summation order cannot affect the forecast.
    return F.greatest(
        round(intercept, 6) + round(slope, 8) * F.col("age"), F.lit(MIN_TREND)
    )


def _aggregate_daily_units(
    items: DataFrame,
    products: DataFrame,
    train_start: dt.date,
    train_end: dt.date,
    forecast_end: dt.date,
) -> DataFrame:
    """Return zero-filled daily units up to ``forecast_end`` for categories sold during training."""
    daily_units = (
        with_category(items, products)
        .withColumn("sale_date", F.to_date("item_ts"))
        .filter(f"sale_date BETWEEN DATE '{train_start}' AND DATE '{forecast_end}'")
        .groupBy("category", "sale_date")
        .agg(F.expr("sum(quantity) AS units"))
    )
    # A category's map has at most one entry per day of the period.
    units_by_category = daily_units.groupBy("category").agg(
        F.expr("map_from_entries(collect_list(struct(sale_date, units))) AS by_day"),
        F.expr("min(sale_date) AS first_sale"),
    )
    return (
        units_by_category.filter(f"first_sale <= DATE '{train_end}'")
        .selectExpr(
            "*",
            f"explode(sequence(DATE '{train_start}', DATE '{forecast_end}')) AS sale_date",
        )
        .selectExpr("category", "sale_date", "nvl(by_day[sale_date], 0) AS units")
        .withColumn("weekday", F.weekday("sale_date"))
    )
