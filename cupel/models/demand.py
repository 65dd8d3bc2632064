"""Top-down demand forecast: forecast the total daily demand, then allocate it across products.

Most products have sales too sparse to estimate their own trend or weekly seasonality. Both are therefore
fitted on the total, and only the recent share of sales is estimated per product.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    inline,
    lit,
    struct,
    try_divide,
    zeroifnull,
)

from cupel.plans.gold import read_facts
from cupel.storage.scratch import materialize

# Half-life of the exponential decay applied to observations when fitting the trend.
TREND_HALF_LIFE_DAYS = 120

# Prior standard deviations of the daily growth rate and of the daily noise around the trend.
GROWTH_SPREAD, DAY_SPREAD = 0.01, 0.1

# The weight of an outlier day, and the lower bound of the trend as a fraction of the mean daily total.
EXCEPTION_WEIGHT, LEAST_LEVEL = 0.01, 0.05

# Half-life of the exponential decay applied to sales when computing product shares.
SHARE_HALF_LIFE_DAYS = 42


def forecast_daily_totals(history: np.ndarray, horizon: int) -> np.ndarray:
    """Forecast a daily series using a linear trend with multiplicative weekday seasonality.

    Observations are weighted by recency. Outliers from an initial median-based fit, such as promotions, are heavily
    downweighted. The slope and seasonality are regularised towards flat, so any history length is fitted the same way.
    """
    if not history.any():
        return np.zeros(horizon)
    day = np.arange(-len(history), horizon)
    is_past, weekday = day < 0, day % 7
    weekday_masks = weekday[is_past] == np.arange(7)[:, None]

    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(history, 7, mode="reflect"), 15
    )
    level = np.maximum(np.median(windows, axis=1), 1.0)
    baseline = (
        level
        * np.array(
            [np.median([*(history / level)[mask], 1]) for mask in weekday_masks]
        )[weekday[is_past]]
    )
    is_inlier = np.abs(history - baseline) <= 0.5 * baseline + 4 * np.sqrt(level)
    decay = 0.5 ** (-day[is_past] / TREND_HALF_LIFE_DAYS)
    weights = decay * np.where(is_inlier, 1, EXCEPTION_WEIGHT)
    mean = np.average(history, weights=decay)

    noise_variance = DAY_SPREAD**2 + 1 / (mean + 1)
    ridge = np.diag([0, noise_variance / GROWTH_SPREAD**2])
    seasonality = np.ones(7)
    regressors = np.stack([np.ones(len(history)), day[is_past]])
    for _ in range(3):
        basis = (regressors * seasonality[weekday[is_past]]).T
        intercept, slope = np.linalg.solve(
            regressors * weights @ basis + ridge, regressors * weights @ history
        )
        trend = np.maximum(intercept + slope * day, LEAST_LEVEL * mean)
        weekday_weights = weekday_masks * weights
        seasonality = (weekday_weights @ history + 1 / DAY_SPREAD) / (
            weekday_weights @ trend[is_past] + 1 / DAY_SPREAD
        )
    return (trend * seasonality[weekday])[~is_past]


def forecast_demand(facts: DataFrame, start: date, horizon: int) -> DataFrame:
    """Forecast each product's daily fact count for ``horizon`` days from ``start``, using only earlier data."""
    age = datediff(lit(start), "order_date").alias("age")
    daily_counts = materialize(
        facts.filter(col("order_date") < start).groupBy("product_id", age).count()
    )

    # Only one total per calendar day is collected to the driver.
    totals = dict(daily_counts.groupBy("age").agg(F.sum("count")).collect())
    history = np.array(
        [totals.get(age, 0) for age in range(max(totals, default=0), 0, -1)],
        dtype=float,
    )
    forecast = array(
        *(
            struct(
                lit(start + timedelta(offset)).alias("forecast_date"),
                lit(float(total)).alias("total"),
            )
            for offset, total in enumerate(forecast_daily_totals(history, horizon))
        )
    )

    weight = F.sum(col("count") * F.pow(0.5, col("age") / SHARE_HALF_LIFE_DAYS))
    share = zeroifnull(try_divide("weight", daily_counts.agg(weight).scalar()))
    product_weights = daily_counts.groupBy("product_id").agg(weight.alias("weight"))
    return product_weights.select(
        "product_id", share.alias("share"), inline(forecast)
    ).select(
        "product_id",
        "forecast_date",
        (col("share") * col("total")).alias("expected_orders"),
    )


def forecast_product_demand(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2026, 3, 4),
    horizon: int = 28,
) -> DataFrame:
    """Forecast each product's daily order count for ``horizon`` days from ``start``."""
    return forecast_demand(read_facts(spark, data_dir), start, horizon)
