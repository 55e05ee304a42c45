"""Tests for the physical plan properties that the core queries need in order to scale."""

import re

import pytest

from dockledger import catalog

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    def explain(name, mode="simple"):
        catalog.all_queries()[name](spark, awkward_dir).explain(mode)
        return capsys.readouterr().out

    return explain


def test_duplicates_are_dropped_before_shuffle(plan_of):
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .*Partial", plan_of("valid_orders")
    )


def test_daily_kpi_prunes_columns_pushes_down_filters_and_limits_shuffles(plan_of):
    formatted_plan = plan_of("daily_kpi", "formatted")
    assert not re.search(
        "status|updated_at|plant_id|received_at",
        " ".join(re.findall("ReadSchema: .*", formatted_plan)),
    )
    assert "PushedFilters: [IsNotNull(order_id)]" in formatted_plan
    assert "Expand" not in formatted_plan
    assert plan_of("daily_kpi").count("Exchange") <= 5


def test_dq_report_scans_each_feed_once_without_joins(plan_of):
    plan = plan_of("dq_report")
    assert (
        plan.count("FileScan"),
        plan.count("Exchange hashpartitioning"),
        plan.count("Join"),
    ) == (2, 1, 0)


def test_kpi_restatements_do_not_aggregate_by_order_and_age(plan_of):
    grouping_keys = re.findall(
        r"Aggregate\(keys=\[(.*?)\]", plan_of("kpi_restatements")
    )
    assert {
        re.sub(r"#\d+", "", keys) for keys in grouping_keys if "age_days" in keys
    } == {"date, age_days"}


def test_clean_orders_uses_salted_join_for_blanket_orders(plan_of):
    assert re.search(r"SortMergeJoin \[order_id#\d+, _salt", plan_of("clean_orders"))


@pytest.mark.parametrize(
    "name", ["clean_orders", "daily_kpi", "kpi_restatements", "orphan_deliveries"]
)
def test_feeds_are_never_broadcast_regardless_of_file_size(spark, plan_of, name):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1g")
    assert "Broadcast" not in plan_of(name)


@pytest.mark.parametrize(
    "name",
    [
        "clean_orders",
        "kpi_cube",
        "kpi_restatements",
        "calendar_volume_alerts",
        "alert_threshold_sweep",
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(plan_of, name):
    assert not re.search(
        "Python|InArrow|InPandas|CartesianProduct|NestedLoop", plan_of(name)
    )
