"""Check how many rows jobs read and write, using the event log of a Spark session run in a separate process."""

import json
from collections import Counter
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

import pytest

from dockledger.drills.queries import corrupt_orders_job
from dockledger.feeds import DELIVERIES, ORDERS
from dockledger.incremental import latest, loads, tables
from dockledger.session import build_session
from dockledger.sources.store import Store
from dockledger.sources.tables import read_feeds
from tests.conftest import SPARK_CONF
from tests.support import delivery, placed, make_raw_feed_df

MERGES = {
    "kpis": tables.merge_into_kpis,
    "clean": tables.upsert_clean,
    "register": latest.register_orders,
}


def run_jobs(data_dir, folder):
    """Store the whole feeds, then load one new order and one delivery on the blanket order. Returns their sizes."""
    log_conf = {
        "enabled": "true",
        "dir": f"{folder}/events",
        "compress": "false",
        "rolling.enabled": "false",
    }
    spark = build_session(
        "local[*]",
        SPARK_CONF
        | {f"spark.eventLog.{name}": value for name, value in log_conf.items()},
    )
    feeds = read_feeds(spark, data_dir)
    blanket_order_id = (
        feeds[1]
        .groupBy("order_id")
        .count()
        .orderBy("count", ascending=False)
        .first()
        .order_id
    )
    batch = make_raw_feed_df(spark, ORDERS, [placed("PO9", "03-28")]), make_raw_feed_df(
        spark, DELIVERIES, [delivery("GR9", blanket_order_id)]
    )
    for name, merge in MERGES.items():
        store = Store(spark, f"{folder}/{name}")
        n_feeds = 1 if name == "register" else 2
        loads.catch_up_in_one_load(store, feeds[:n_feeds], merge)
        spark.sparkContext.setLocalProperty("measured", name)
        with store.transaction():
            merge(store, *batch[:n_feeds])
        spark.sparkContext.setLocalProperty("measured", None)
    row_counts = [feed.count() for feed in feeds]
    spark.sparkContext.setLocalProperty("measured", "corruption")
    corrupt_orders_job(spark, data_dir).write.mode("overwrite").format("noop").save()
    spark.stop()
    return row_counts


@pytest.fixture(scope="module")
def costs(large_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("costs")
    (folder / "events").mkdir()
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        n_orders, n_deliveries = pool.submit(run_jobs, large_dir, folder).result()
    row_counts = Counter(orders=n_orders, deliveries=n_deliveries)
    job_by_stage = {}
    [log_path] = (folder / "events").glob("local-*")
    for event in map(json.loads, log_path.read_bytes().splitlines()):
        if event["Event"] == "SparkListenerStageSubmitted":
            job_by_stage[event["Stage Info"]["Stage ID"]] = event["Properties"].get(
                "measured"
            )
        elif event["Event"] == "SparkListenerTaskEnd" and (
            metrics := event.get("Task Metrics")
        ):
            row_counts[job_by_stage[event["Stage ID"]], "read"] += metrics[
                "Input Metrics"
            ]["Records Read"]
            row_counts[job_by_stage[event["Stage ID"]], "written"] += metrics[
                "Output Metrics"
            ]["Records Written"]
    return row_counts


@pytest.mark.parametrize("name", MERGES)
def test_small_incremental_load_avoids_full_scan_and_rewrite(costs, name):
    assert costs[name, "read"] < (costs["orders"] + costs["deliveries"]) / 50
    assert 0 < costs[name, "written"] < 500


def test_corruption_job_scans_feed_at_most_about_seven_times(costs):
    assert 0 < costs["corruption", "read"] < 7.1 * costs["orders"]
