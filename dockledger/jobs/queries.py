"""Queries that run the batch jobs on the CSV exports archived in a data directory and return their outputs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dockledger.alerts.volume import DROP_THRESHOLD
from dockledger.feeds import DELIVERIES, FEEDS, ORDERS
from dockledger.incremental.loads import received_before
from dockledger.jobs import batch, mart
from dockledger.jobs.outputs import (
    ALERT_LOG,
    CLEAN_TABLE,
    KPI_TABLE,
    QUALITY_REPORT,
    control_totals,
)
from dockledger.plans.layers import CLEAN_COLUMNS, build_clean_table
from dockledger.session import run_concurrently
from dockledger.sources.csv_lines import restore_exports, restore_multiline_exports
from dockledger.sources.csv_tables import read_csv_columns
from dockledger.sources.scratch import scratch_folder
from dockledger.sources.store import Store
from dockledger.sources.tables import read_feeds
from dockledger.sources.versions import CURRENT

# Extra columns in the wide report, keyed by the standard column they follow: {alias: (feed name, source column)}.
_EXTRA_COLUMNS_AFTER = {
    "updated_at_order": {
        "unit": (ORDERS.name, "unit"),
        "unit_price": (ORDERS.name, "unit_price"),
        "remark": (ORDERS.name, "remark"),
        "export_user_order": (ORDERS.name, "export_user"),
    },
    "updated_at_delivery": {"export_user_delivery": (DELIVERIES.name, "export_user")},
}


def _restored_exports(spark: SparkSession, data_dir: str) -> batch.RawFiles:
    return batch.RawFiles(
        *run_concurrently(
            spark, *[partial(restore_exports, spark, data_dir, feed) for feed in FEEDS]
        )
    )


def _publish_kpis(spark: SparkSession, exports: batch.RawFiles) -> str:
    output_dir = scratch_folder(spark, "outputs")
    batch.run_kpi_job(spark, exports, output_dir)
    return output_dir


def kpi_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the KPI job and return the published KPI table.

    The job ingests both feeds, quarantines malformed lines, and publishes the clean table and the KPIs as CSV.
    Deduplication keeps the copy of a record from the file whose name sorts last.
    """
    return KPI_TABLE.read(
        spark, _publish_kpis(spark, _restored_exports(spark, data_dir))
    )


def published_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the KPI job and return the published clean table."""
    return CLEAN_TABLE.read(
        spark, _publish_kpis(spark, _restored_exports(spark, data_dir))
    )


def monitoring_job(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Run the KPI job and then the monitoring job, and return the published quality report.

    The monitoring job checks the raw files and also publishes the alert log from the saved KPIs. Failed checks do
    not stop the job.
    """
    exports = _restored_exports(spark, data_dir)
    output_dir = _publish_kpis(spark, exports)
    batch.run_monitoring_job(
        spark, exports, f"{output_dir}/{KPI_TABLE.name}", output_dir, run_time=run_time
    )
    return QUALITY_REPORT.read(spark, output_dir)


def saved_kpi_alert_job(
    spark: SparkSession,
    data_dir: str,
    threshold: float = DROP_THRESHOLD,
    run_time: datetime | None = None,
) -> DataFrame:
    """Run the KPI job and then the alert job, and return the published alert log.

    The alert job reads only the KPI table, so trying a different ``threshold`` is cheap once the KPIs are saved.
    """
    output_dir = _publish_kpis(spark, _restored_exports(spark, data_dir))
    batch.run_alert_job(
        spark, f"{output_dir}/{KPI_TABLE.name}", output_dir, threshold, run_time
    )
    return ALERT_LOG.read(spark, output_dir)


def full_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh, stop it after the KPI table, resume it, and return the control totals.

    Each of the four outputs gets a row count and the sum of its control column, both computed from the published
    files, so that consumers can reconcile their copies.
    """
    exports = _restored_exports(spark, data_dir)
    output_dir = scratch_folder(spark, "outputs")
    batch.run_full_refresh(spark, exports, output_dir, stop_after_kpis=True)
    batch.run_full_refresh(spark, exports, output_dir)
    return control_totals(spark, output_dir)


def wide_clean_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Return the clean table with fractional quantities, units, prices and remarks, read from its stable path.

    The KPI job runs on the multiline order exports and keeps every column found in any header. Extra values come
    from the record retained by cleaning. The job runs ``runs`` times, each run replacing the previous output.
    """
    export_dirs = run_concurrently(
        spark,
        partial(restore_multiline_exports, spark, data_dir),
        partial(restore_exports, spark, data_dir, DELIVERIES),
    )
    exports = batch.RawFiles(
        *export_dirs, multiline=[ORDERS.name], fractional=True, keep_further=True
    )
    output_dir = output_dir or scratch_folder(spark, "outputs")
    *_, schema_options = (
        batch.run_kpi_job(spark, exports, output_dir) for _ in range(runs)
    )
    published_names, projection = schema_options.published_names(), {}
    for name in CLEAN_COLUMNS:
        projection |= {name: name} | {
            alias: published_names.get(source)
            for alias, source in _EXTRA_COLUMNS_AFTER.get(name, {}).items()
        }
    available = {alias: name for alias, name in projection.items() if name}
    clean_df = read_csv_columns(
        spark,
        f"{output_dir}/{CLEAN_TABLE.name}/{CURRENT}",
        schema_options.clean_columns(),
        available,
    )
    return clean_df.select(
        *[
            alias if alias in available else lit(None).cast("string").alias(alias)
            for alias in projection
        ]
    )


def dashboard_mart_job(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[str | None] = ("2024-03-01", None),
    store_dir: str | None = None,
) -> DataFrame:
    """Load the dashboard mart as of each time in ``runs`` and return its facts; ``None`` includes all records.

    Each run overwrites the fact table and appends new plants, suppliers and materials to their dimensions. Members
    are never deleted and their surrogate keys never change, so saved dashboard filters stay valid. Nulls map to key 0.
    """
    store = Store(spark, store_dir or scratch_folder(spark, "mart"))
    feeds = read_feeds(spark, data_dir)
    for run_time in runs:
        mart.publish_mart(
            store,
            build_clean_table(*[received_before(raw_df, run_time) for raw_df in feeds]),
        )
    return mart.read_facts(store)
