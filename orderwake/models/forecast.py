"""Forecast daily GMV per category as its share of a shop-wide trend with weekly seasonality.

Per-category series are noisy, so seasonality and trend are fitted on shop-wide totals.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    greatest,
    lit,
    posexplode,
)

from orderwake.analytics.sales import with_category
from orderwake.functions.money import gross_value, sum_money
from orderwake.session import checkpoint

# Before fitting, outliers such as sale days are clipped to within this fraction of their
# weekday's median.
TYPICAL_SPREAD = 0.25

# Minimum days of history needed to separate the trend from weekly seasonality.
MIN_TREND_DAYS = 21


def forecast_relative_to_mean(history: np.ndarray, horizon: int) -> np.ndarray:
    """Forecast the next `horizon` values of a daily series as multiples of its mean."""
    history = np.maximum(history, 0.0)
    if len(history) < 7 or history.mean() == 0:
        return np.ones(horizon)
    days = np.arange(len(history) + horizon)
    past = days[: len(history)]
    future = days[len(history) :]

    medians = np.array([np.median(history[weekday::7]) for weekday in range(7)])[
        past % 7
    ]
    clipped = np.clip(
        history, medians * (1 - TYPICAL_SPREAD), medians * (1 + TYPICAL_SPREAD)
    )
    seasonality = np.array([clipped[weekday::7].mean() for weekday in range(7)])

    active_days = past[seasonality[past % 7] > 0]
    trend = [0.0, 1.0]
    if len(active_days) >= MIN_TREND_DAYS:
        trend = np.polyfit(
            active_days, clipped[active_days] / seasonality[active_days % 7], deg=1
        )
    return (
        np.maximum(seasonality[future % 7] * np.polyval(trend, future), 0.0)
        / history.mean()
    )


def forecast_gmv(
    orders: DataFrame,
    products: DataFrame,
    train_start: date,
    train_end: date,
    horizon: int,
) -> DataFrame:
    """Return forecast and actual GMV per category for the `horizon` days after `train_end`.

    The model is fitted on `train_start` through `train_end`, inclusive.
    """
    day = col("day")
    training_days = (train_end - train_start).days + 1
    daily_gmv = checkpoint(
        with_category(orders, products)
        .withColumn("day", datediff("date", lit(train_start)))
        .filter(
            col("category").isNotNull() & day.between(0, training_days + horizon - 1)
        )
        .groupBy("category", "day")
        .agg(sum_money(gross_value()).alias("gmv"))
    )
    train_df = daily_gmv.filter(day < training_days)

    # Safe to collect: at most one row per training day, regardless of order volume.
    history = np.zeros(training_days)
    for day_index, gmv in (
        train_df.groupBy("day").agg(F.sum("gmv").cast("double")).collect()
    ):
        history[day_index] = gmv
    forecast_factors = lit(forecast_relative_to_mean(history, horizon).tolist())

    mean_daily_gmv = greatest(F.sum("gmv").cast("double") / training_days, lit(0.0))
    return (
        train_df.groupBy("category")
        .agg(mean_daily_gmv.alias("mean_day"))
        .select("*", posexplode(forecast_factors).alias("step", "factor"))
        .withColumn("day", col("step") + training_days)
        .join(daily_gmv, ["category", "day"], "left")
        .select(
            "category",
            date_add(lit(train_start), day).alias("forecast_day"),
            coalesce("gmv", lit(0)).alias("actual_gmv"),
            (col("mean_day") * col("factor")).alias("forecast_gmv"),
        )
    )
