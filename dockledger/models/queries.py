"""Queries that fit models to the feeds in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dockledger.feeds import ORDERS
from dockledger.models import anomalies, forecast, lead_times, risk, segments, suppliers
from dockledger.operators.clipping import clip_outliers
from dockledger.plans.layers import dated_orders, valid_records
from dockledger.plans.outcomes import order_outcomes
from dockledger.sources.scratch import materialize
from dockledger.sources.tables import read_feed, read_feeds


def quantity_outlier_clipping(
    spark: SparkSession, data_dir: str, sigmas: int = 4
) -> DataFrame:
    """Find quantity outliers per material by iterative sigma clipping, since large outliers mask smaller ones.

    Each iteration removes the valid orders more than ``sigmas`` standard deviations from the mean of the remaining
    orders, until convergence. Returns the removed orders.
    """
    orders = valid_records(read_feed(spark, data_dir, ORDERS), ORDERS).select(
        "order_id", "material_id", "quantity"
    )
    outliers = clip_outliers(
        materialize(orders), "material_id", "quantity", "order_id", sigmas
    )
    return outliers.withColumnRenamed("step", "removed_in_round")


def adjusted_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate supplier, plant and material effects on lead time, so that suppliers can be compared fairly.

    Suppliers are not penalized for materials with long lead times. A ridge regression separates the three effects
    on days to first delivery, and shrinks members with few orders towards the mean.
    """
    return lead_times.adjusted_lead_times(order_outcomes(*read_feeds(spark, data_dir)))


def late_delivery_risk(
    spark: SparkSession, data_dir: str, score_from: str = "2024-02-01"
) -> DataFrame:
    """Predict the probability that each new order has no on-time delivery.

    The model is trained on orders placed before ``score_from`` and uses only features available at order time.
    Unseen suppliers, plants and materials are treated as average.
    """
    return risk.late_delivery_risk(
        order_outcomes(*read_feeds(spark, data_dir)), score_from
    )


def lead_time_prediction(
    spark: SparkSession, data_dir: str, score_from: str = "2024-02-01"
) -> DataFrame:
    """Predict the 90th percentile of days to first delivery for each new order.

    The prediction is the promised lead time plus a delay estimated from the supplier's orders before ``score_from``.
    """
    return lead_times.predict_lead_times(
        order_outcomes(*read_feeds(spark, data_dir)), score_from, 90
    )


def order_volume_forecast(
    spark: SparkSession, data_dir: str, first_day: str = "2024-03-04", days: int = 14
) -> DataFrame:
    """Forecast each plant's daily order volume as a baseline for alerting.

    The recent level, weekly seasonality and plant share are estimated from the days before ``first_day``.
    """
    orders = dated_orders(read_feed(spark, data_dir, ORDERS))
    return forecast.forecast_volumes(orders, date.fromisoformat(first_day), days)


def impute_missing_supplier(
    spark: SparkSession, data_dir: str, score_from: str = "2024-03-01"
) -> DataFrame:
    """Predict the supplier for orders missing one, and for recent orders so that accuracy can be measured.

    Uses the material's most frequent supplier among orders before ``score_from``, falling back to the plant's and
    then to the most frequent overall.
    """
    return suppliers.impute_suppliers(
        dated_orders(read_feed(spark, data_dir, ORDERS)), score_from
    )


def supplier_segments(spark: SparkSession, data_dir: str, count: int = 4) -> DataFrame:
    """Segment suppliers by their delivery, on-time and in-full rates.

    Suppliers with at least ten orders are clustered by k-means on the three standardized rates.
    Segment 0 performs best.
    """
    return segments.segment_suppliers(
        order_outcomes(*read_feeds(spark, data_dir)), count
    )


def record_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each order and its deliveries for anomalies that rule-based checks miss.

    Lot size, promised time, choice of supplier, lead time, fill rate and number of loads are scored jointly. A
    typical order scores about 1, and ``main_factor`` names the top contributing feature.
    """
    return anomalies.score_anomalies(order_outcomes(*read_feeds(spark, data_dir)))
