"""Output table definitions, and resumable runs that track which outputs have been published."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from dockledger.alerts.volume import ALERT_COLUMNS
from dockledger.functions.numbers import total
from dockledger.operators.reshape import union_all
from dockledger.plans.kpi import KPI_COLUMNS
from dockledger.plans.layers import CLEAN_COLUMNS
from dockledger.quality.checks import REPORT_COLUMNS
from dockledger.sources.csv_tables import read_csv
from dockledger.sources.files import SharedPath
from dockledger.sources.versions import VersionedOutput


@dataclass(frozen=True)
class Output:
    """A published CSV table. Consumers can reconcile their copy against the sum of ``control_column``."""

    name: str
    columns: Mapping[str, str]
    control_column: str

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read the latest published version of the table from ``output_dir``."""
        return read_csv(
            spark,
            VersionedOutput(spark, f"{output_dir}/{self.name}").current(),
            self.columns,
        )


CLEAN_TABLE = Output("factory_orders_clean", CLEAN_COLUMNS, "has_delivery")
KPI_TABLE = Output("daily_factory_kpi", KPI_COLUMNS, "total_deliveries")
QUALITY_REPORT = Output("dq_report", REPORT_COLUMNS, "failed_count")
ALERT_LOG = Output("alert_log", ALERT_COLUMNS, "current_value")
OUTPUTS = (CLEAN_TABLE, KPI_TABLE, QUALITY_REPORT, ALERT_LOG)


class Run:
    """A job run that writes to an output directory. Reusing a ``run_id`` resumes it; a new one replaces its outputs."""

    def __init__(self, spark: SparkSession, output_dir: str, run_id: str | None = None):
        self.spark = spark
        self.output_dir = output_dir
        self.run_id = run_id or uuid.uuid4().hex

    def publish(self, name: str, write: Callable[[str], object]) -> str:
        """Publish an output using ``write`` unless this run already published it, and return its current path."""
        versions = VersionedOutput(self.spark, f"{self.output_dir}/{name}")
        return (
            versions.current()
            if versions.published_by() == self.run_id
            else versions.publish(write, self.run_id)
        )

    def started_at(self) -> datetime:
        """Return the run's start time, persisted on first use so that a resumed run reports the same timestamp."""
        runs_dir = SharedPath(self.spark, f"{self.output_dir}/_runs")
        if not (runs_dir / self.run_id).exists():
            runs_dir.create_file(self.run_id, datetime.now().isoformat())
        return datetime.fromisoformat((runs_dir / self.run_id).read_text())


def control_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Compute each output's row count and control total from its published files."""
    return union_all(
        output.read(spark, output_dir).agg(
            lit(output.name).alias("output_name"),
            count("*").alias("row_count"),
            total(output.control_column).alias("control_total"),
        )
        for output in OUTPUTS
    )
