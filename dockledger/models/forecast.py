"""Daily order volume forecasts per plant: the product of overall level, weekly seasonality and plant share.

All training days are used, with exponentially decaying weights. Level and seasonality are robust means over all
plants combined, so they are not distorted by an outage or by noise from a small plant.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lit, try_divide

from dockledger.alerts.volume import daily_volumes
from dockledger.operators.reshape import explode_rows
from dockledger.sources.scratch import materialize

# Half-lives in days of the weights for the level, the plant shares and the weekly seasonality.
HALF_LIVES = (10.0, 28.0, 56.0)


def _weighted_interquartile_mean(values: np.ndarray, weights: np.ndarray) -> float:
    """Return the weighted mean of the values in the interquartile range, or 0 if all weights are zero."""
    if not weights.any():
        return 0.0
    order = np.argsort(values, kind="stable")
    clipped_cdf = np.clip(np.cumsum(weights[order]) / weights.sum(), 0.25, 0.75)
    return float(2 * np.diff(clipped_cdf, prepend=0.25) @ values[order])


def _forecast_daily_totals(
    totals_by_age: dict[int, int], level_half_life: float, seasonal_half_life: float
) -> np.ndarray:
    """Forecast seven days of volume across all plants, from totals keyed by days before the forecast start."""
    ages = np.arange(1, max(totals_by_age, default=1) + 1)
    totals = np.array([totals_by_age.get(age, 0) for age in ages.tolist()], float)
    weekdays = -ages % 7
    weights = 0.5 ** (ages / seasonal_half_life)
    weights_by_weekday = [
        weights * (weekdays == day) if day in weekdays else weights for day in range(7)
    ]
    seasonality = np.array(
        [
            _weighted_interquartile_mean(totals, day_weights)
            for day_weights in weights_by_weekday
        ]
    )
    baseline = seasonality[weekdays]
    return seasonality * _weighted_interquartile_mean(
        totals[baseline > 0] / baseline[baseline > 0],
        0.5 ** (ages[baseline > 0] / level_half_life),
    )


def _plant_shares(volumes: DataFrame, half_life: float) -> DataFrame:
    """Compute each plant's ``share`` of the weighted volume since its first order.

    The unpartitioned window holds only one row per day.
    """
    weighted_volume = F.sum(
        (col("total_orders") * F.pow(0.5, col("age") / half_life)).cast(
            "decimal(28,12)"
        )
    )
    daily_totals = volumes.groupBy("age").agg(weighted_volume.alias("overall"))
    running_totals = daily_totals.withColumn(
        "overall", F.sum("overall").over(Window.orderBy("age")).cast("double")
    )
    plants = volumes.groupBy("plant_id").agg(
        weighted_volume.cast("double").alias("own"), F.max("age").alias("age")
    )
    return plants.join(running_totals, "age").withColumn(
        "share", coalesce(try_divide("own", "overall"), lit(0.0))
    )


def forecast_volumes(
    orders: DataFrame,
    first_day: date,
    days: int,
    half_lives: tuple[float, float, float] = HALF_LIVES,
) -> DataFrame:
    """Return ``forecast_orders`` per plant for ``days`` days, trained on the dated orders before ``first_day``."""
    level_half_life, share_half_life, seasonal_half_life = half_lives
    volumes = daily_volumes(orders.dropna(subset="plant_id"), "plant_id")
    volumes = materialize(
        volumes.withColumn("age", datediff(lit(first_day), "date")).where(
            col("age") > 0
        )
    )
    week_forecast = _forecast_daily_totals(
        dict(volumes.groupBy("age").agg(F.sum("total_orders")).collect()),
        level_half_life,
        seasonal_half_life,
    )
    calendar = explode_rows(
        {"date": first_day + timedelta(day), "expected": float(week_forecast[day % 7])}
        for day in range(days)
    )
    plant_days = _plant_shares(volumes, share_half_life).select(
        "plant_id", "share", calendar
    )
    return plant_days.select(
        "plant_id", "date", (col("share") * col("expected")).alias("forecast_orders")
    )
