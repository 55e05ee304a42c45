"""Tests for model accuracy on held-out orders and for data leakage from the scored orders into training."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, when

from dockledger import catalog
from dockledger.feeds import DELIVERIES, DIMENSIONS, ORDERS
from dockledger.models import (
    anomalies,
    forecast,
    lead_times,
    queries,
    risk,
    segments,
    suppliers,
)
from dockledger.plans.layers import dated_orders
from dockledger.plans.outcomes import order_outcomes
from dockledger.quality.rules import suggest_and_check
from dockledger.sources.scratch import materialize
from dockledger.sources.tables import read_feeds
from tests.support import (
    to_multiset,
    compute_expected_clip_steps,
    delivery,
    order,
    make_raw_feed_df,
    collect_row_multiset,
    run_cross_check_query,
)


@pytest.fixture(scope="module")
def truth(medium_dir):
    """Return the ground-truth outcome of each valid order, computed with DuckDB."""
    orders = run_cross_check_query(medium_dir, "first_deliveries")
    lead_days = (orders.first_day - orders.order_day).dt.days.clip(lower=0)
    return orders.assign(lead=lead_days, missed=1 - orders.any_on_time)


@pytest.fixture(scope="module")
def outcomes(spark, awkward_dir):
    return materialize(order_outcomes(*read_feeds(spark, awkward_dir)))


def perturb_outcomes_from(outcomes, cutoff_date, **overrides):
    """Override column values for orders placed on or after ``cutoff_date`` and repartition the result."""
    is_held_out = col("order_day") >= cutoff_date
    updated_columns = {
        name: when(is_held_out, value).otherwise(col(name))
        for name, value in overrides.items()
    }
    return outcomes.withColumns(updated_columns).repartition(5)


def test_risk_scores_rank_missed_orders_first_and_are_calibrated(
    spark, medium_dir, truth
):
    risks = queries.late_delivery_risk(spark, medium_dir).toPandas()
    assert sorted(risks.order_id) == sorted(
        truth.query("order_day >= '2024-02-01'").order_id
    )
    scored = risks.merge(truth).query("due_day < '2024-03-25'")
    n_missed = scored.missed.sum()
    n_on_time = (1 - scored.missed).sum()
    auc = (
        scored.risk.rank()[scored.missed == 1].sum() - n_missed * (n_missed + 1) / 2
    ) / (n_missed * n_on_time)
    assert auc >= 0.7
    assert abs(scored.risk.mean() - scored.missed.mean()) <= 0.04


def test_risk_scores_ignore_deliveries_of_scored_orders(outcomes):
    risks = collect_row_multiset(risk.late_delivery_risk(outcomes, "2024-02-01"))
    perturbed_df = perturb_outcomes_from(outcomes, "2024-02-01", on_time_deliveries=0)
    assert risks == collect_row_multiset(
        risk.late_delivery_risk(perturbed_df, "2024-02-01")
    )
    assert all(0 < probability < 1 for _, probability in risks)


def test_p90_lead_times_are_calibrated_and_beat_baseline(spark, medium_dir, truth):
    def pinball_loss(predicted):
        return np.maximum(
            0.9 * (scored.lead - predicted), 0.1 * (predicted - scored.lead)
        ).mean()

    predictions = queries.lead_time_prediction(spark, medium_dir).toPandas()
    assert sorted(predictions.order_id) == sorted(
        truth.query("order_day >= '2024-02-01'").order_id
    )
    scored = (
        predictions.merge(truth).query("order_day < '2024-03-01'").dropna(subset="lead")
    )
    assert 0.86 <= (scored.lead <= scored.p90_days).mean() <= 0.94
    assert pinball_loss(scored.p90_days) <= 0.8 * pinball_loss(
        truth.query("order_day < '2024-02-01'").lead.quantile(0.9)
    )


def test_lead_times_ignore_deliveries_of_scored_orders(outcomes):
    perturbed_df = perturb_outcomes_from(outcomes, "2024-02-01", lead_days=99)
    expected, actual = (
        collect_row_multiset(lead_times.predict_lead_times(df, "2024-02-01", 90))
        for df in (outcomes, perturbed_df)
    )
    assert expected == actual
    assert all(days >= 0 for _, days in expected)


def test_adjusted_lead_times_solve_the_normal_equations(spark, medium_dir, truth):
    train = truth.dropna(subset=[*DIMENSIONS, "lead"])
    design = pd.get_dummies(train[list(DIMENSIONS)], dtype=float)
    gram = design.T @ design + 10 * np.eye(design.shape[1])
    expected = train.lead.mean() + np.linalg.solve(
        gram, design.T @ (train.lead - train.lead.mean())
    )
    members = queries.adjusted_lead_times(spark, medium_dir).collect()
    actual = {f"{row.dimension}_{row.member}": row[2:] for row in members}
    assert actual == {
        name: (design[name].sum(), pytest.approx(days, abs=1e-8))
        for name, days in zip(design, expected)
    }


def test_forecast_beats_four_week_mean_baseline(spark, large_dir):
    counts = run_cross_check_query(large_dir, "plant_calendar").pivot(
        index="date", columns="plant_id", values="current_value"
    )
    actual = counts["2024-03-04":"2024-03-17"]
    predicted = queries.order_volume_forecast(spark, large_dir).toPandas()
    predicted = predicted.pivot(
        index="date", columns="plant_id", values="forecast_orders"
    )
    naive_error = (
        (actual - counts["2024-02-05":"2024-03-03"].mean()).abs().to_numpy().sum()
    )
    assert np.abs(actual.to_numpy() - predicted.to_numpy()).sum() <= 0.65 * naive_error


def test_forecast_ignores_orders_on_or_after_start_date(outcomes):
    start_date = date(2024, 3, 4)
    history_df = outcomes.where(col("order_day") < start_date)
    actual, expected = (
        collect_row_multiset(forecast.forecast_volumes(df, start_date, 14))
        for df in (outcomes, history_df)
    )
    assert actual == expected
    assert all(order_count >= 0 for _, _, order_count in actual)


def test_forecast_uses_history_older_than_100_days(spark, medium_dir):
    orders = materialize(dated_orders(read_feeds(spark, medium_dir)[0]))
    last_100_days = orders.where("order_day >= '2023-11-25'")
    full_forecast, recent_forecast = (
        collect_row_multiset(forecast.forecast_volumes(df, date(2024, 3, 4), 7))
        for df in (orders, last_100_days)
    )
    assert (
        full_forecast.total() == recent_forecast.total()
        and full_forecast != recent_forecast
    )


def test_supplier_imputation_meets_accuracy_threshold(spark, medium_dir, truth):
    predictions = queries.impute_missing_supplier(spark, medium_dir).toPandas()
    is_scored = truth.supplier_id.isna() | (truth.order_day >= "2024-03-01")
    assert sorted(predictions.order_id) == sorted(truth.order_id[is_scored])
    assert predictions.predicted_supplier.isin(
        truth.query("order_day < '2024-03-01'").supplier_id.dropna()
    ).all()
    assert predictions.dropna().eval("supplier_id == predicted_supplier").mean() >= 0.78


def test_supplier_imputation_ignores_suppliers_of_scored_orders(outcomes):
    perturbed_df = perturb_outcomes_from(outcomes, "2024-03-01", supplier_id="other")
    expected, actual = (
        suppliers.impute_suppliers(df, "2024-03-01").drop("supplier_id")
        for df in (outcomes, perturbed_df)
    )
    assert collect_row_multiset(expected) == collect_row_multiset(actual)


def test_models_score_every_order_without_training_data(outcomes):
    order_count = outcomes.count()
    assert collect_row_multiset(
        risk.late_delivery_risk(outcomes, "1900-01-01"), "risk"
    ) == {(0.5,): order_count}
    assert (
        collect_row_multiset(
            lead_times.predict_lead_times(outcomes, "1900-01-01", 90).dropna()
        ).total()
        == order_count
    )
    assert collect_row_multiset(
        suppliers.impute_suppliers(outcomes, "1900-01-01"), "predicted_supplier"
    ) == {(None,): order_count}


@pytest.mark.parametrize("data", ["small_dir", "medium_dir"])
def test_segments_are_compact_and_non_empty(spark, request, data):
    result = queries.supplier_segments(spark, request.getfixturevalue(data)).toPandas()
    shares = result[["delivered_share", "on_time_share", "filled_share"]]
    points = (shares - shares.mean()) / shares.std(ddof=0)
    centroids = points.groupby(result.segment).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.95
    assert (
        distances[result.index, result.segment].sum()
        <= 0.4 * (points.to_numpy() ** 2).sum()
    )


def test_segments_converge_with_single_initialization(spark, medium_dir, monkeypatch):
    monkeypatch.setattr("dockledger.operators.kmeans.RESTARTS", 1)
    result = queries.supplier_segments(spark, medium_dir).toPandas()
    shares = result[["delivered_share", "on_time_share", "filled_share"]]
    points = shares / shares.std(ddof=0)
    distances = (
        (points.to_numpy()[:, None] - points.groupby(result.segment).mean().to_numpy())
        ** 2
    ).sum(axis=2)
    assert (distances.argmin(axis=1) == result.segment).all()


def test_identical_suppliers_share_one_segment(outcomes):
    undelivered_df = perturb_outcomes_from(
        outcomes, "1900-01-01", deliveries=0, on_time_deliveries=0, delivered_quantity=0
    )
    assert set(
        collect_row_multiset(segments.segment_suppliers(undelivered_df, 4), "segment")
    ) == {(0,)}


def test_quantity_outliers_match_reference_clipping(spark, medium_dir, truth):
    steps = {
        material: compute_expected_clip_steps(quantities.tolist())
        for material, quantities in truth.groupby("material_id").quantity
    }
    rows = truth.dropna(subset="material_id")[
        ["order_id", "material_id", "quantity"]
    ].itertuples(index=False)
    outliers = [row for row in rows if row.quantity in steps[row.material_id]]
    expected = to_multiset(
        (*row, steps[row.material_id][row.quantity]) for row in outliers
    )
    assert (
        collect_row_multiset(queries.quantity_outlier_clipping(spark, medium_dir))
        == expected
    )


def test_multivariate_outliers_get_highest_anomaly_scores(spark):
    rng, orders, deliveries = random.Random(2), [], []

    def add_order(order_id, cluster, **overrides):
        quantity = overrides.get(
            "quantity", round(10 ** (cluster + 1) * rng.uniform(0.8, 1.2))
        )
        due_at = datetime(2024, 1, 4) + timedelta(days=12 * cluster + rng.randrange(2))
        delivered_at = overrides.get("came", due_at + timedelta(days=rng.randrange(2)))
        supplier = overrides.get("supplier", f"S{cluster}")
        order_fields = {
            "quantity": quantity,
            "expected_delivery_date": str(due_at.date()),
        }
        orders.append(
            order(
                order_id,
                material_id=f"M{cluster}",
                supplier_id=supplier,
                **order_fields,
            )
        )
        if "undelivered" not in overrides:
            deliveries.append(
                delivery(
                    order_id,
                    order_id,
                    delivery_date=str(delivered_at),
                    delivered_quantity=quantity,
                )
            )

    for i in range(400):
        add_order(f"usual {i}", i % 2)
    add_order("lot_size", 0, quantity=100, undelivered=True)
    add_order("supplier_choice", 0, supplier="S1")
    add_order("lead_time", 1, came=datetime(2024, 1, 4))
    feeds = make_raw_feed_df(spark, ORDERS, orders), make_raw_feed_df(
        spark, DELIVERIES, deliveries
    )
    scores = anomalies.score_anomalies(order_outcomes(*feeds))
    ranked = scores.orderBy(desc("anomaly_score")).collect()
    assert len(ranked) == len(orders)
    assert all(row.order_id == row.main_factor for row in ranked[:3])


def test_every_edge_case_order_gets_finite_anomaly_score(outcomes):
    scores = anomalies.score_anomalies(outcomes).toPandas()
    assert len(scores) == outcomes.count()
    assert np.isfinite(scores.anomaly_score).all()


def test_suggested_rules_detect_violations_in_new_records(spark):
    historical_orders = [
        order(f"PO{n:04d}", quantity=8 + n % 8, supplier_id="S1" if n % 2 else None)
        for n in range(300)
    ]
    defects = [
        {"quantity": 5000},
        {"status": "Lost"},
        {"material_id": None},
        {"order_date": "01.03.2024 08:00:00"},
    ]
    new_orders = [
        order(f"PO{n:04d}", received_at="2024-03-02 00:00:00", **defects[n % 4])
        for n in range(280, 360)
    ]
    suggestions = suggest_and_check(
        make_raw_feed_df(spark, ORDERS, historical_orders + new_orders),
        ORDERS,
        "2024-03-01",
    )
    rules = {row[1:3]: row for row in suggestions.collect()}
    assert {
        key: (row.rule, row.new_violations, row.example)
        for key, row in rules.items()
        if row.worsened
    } == {
        ("order_id", "key"): ("no value twice", 20, "PO0280"),
        ("material_id", "required"): ("not null", 20, None),
        ("order_date", "format"): (
            "looks like 9999-99-99 99:99:99",
            20,
            "01.03.2024 08:00:00",
        ),
        ("quantity", "range"): ("between 4 and 32", 20, "5000"),
        ("status", "vocabulary"): ("stripped and lowered, one of open", 20, "Lost"),
    }
    assert ("supplier_id", "required") not in rules


@pytest.mark.parametrize(
    "name", [*catalog.discover_queries("models"), "suggest_quality_rules"]
)
def test_empty_feeds_give_empty_results(spark, empty_dir, name):
    assert catalog.all_queries()[name](spark, empty_dir).collect() == []
