"""Batch jobs over raw CSV files: KPIs, monitoring, alerts, a resumable full refresh, and the feed import."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    bit_xor,
    col,
    lit,
    regexp_replace,
    xxhash64,
)

from dockledger.alerts.volume import (
    DROP_THRESHOLD,
    to_alert_log,
    compare_with_previous,
    filter_drops,
)
from dockledger.feeds import FEEDS, Feed
from dockledger.functions.dates import timestamp_literal
from dockledger.jobs.layout import SchemaOptions
from dockledger.jobs.outputs import (
    ALERT_LOG,
    CLEAN_TABLE,
    KPI_TABLE,
    QUALITY_REPORT,
    Run,
)
from dockledger.operators.ordered import running_count, with_window_measures
from dockledger.operators.reshape import union_all
from dockledger.plans.kpi import KPI_COLUMNS, compute_daily_kpis_from_clean
from dockledger.plans.layers import build_clean_table, convert_date_formats
from dockledger.quality.checks import quality_report, report_order
from dockledger.session import run_concurrently, with_settings
from dockledger.sources.csv_lines import CsvLines, lines_from_files, load_files
from dockledger.sources.csv_records import (
    RECORD_ORDER,
    accepted,
    as_raw_feed,
    collect_header_names,
    ingest,
    parse_records,
    read_ingested,
    with_blocks,
)
from dockledger.sources.csv_tables import write_csv, write_report
from dockledger.sources.files import SharedPath
from dockledger.sources.tables import feed_path, read_feed
from dockledger.sources.versions import VersionedOutput


@dataclass(frozen=True)
class RawFiles:
    """Paths and parsing options for the raw feeds. Each path is a CSV file, a directory, or a published export.

    ``multiline`` lists the feeds whose quoted values may contain line breaks. ``date_layouts`` maps date columns to
    the source's format where it differs from the feed's default. ``fractional`` allows quantities such as 12.5.
    ``keep_further`` adds all extra columns found in any header to the clean table as strings.
    """

    orders: str
    deliveries: str
    multiline: Sequence[str] = ()
    date_layouts: Mapping[str, str] = field(default_factory=dict)
    fractional: bool = False
    keep_further: bool = False

    def __post_init__(self) -> None:
        if unknown := self.date_layouts.keys() - {
            name for feed in FEEDS for name in feed.date_layouts
        }:
            raise ValueError(f"not a date column: {', '.join(sorted(unknown))}")

    def paths(self, spark: SparkSession) -> list[str]:
        """Resolve each feed's input path. Raises if one is missing, so that a job fails before writing anything."""
        return [
            VersionedOutput(spark, path).current()
            for path in (self.orders, self.deliveries)
        ]

    def lines(self, spark: SparkSession) -> list[tuple[Feed, CsvLines]]:
        """Return each feed paired with its CSV lines."""
        sources = zip(FEEDS, self.paths(spark))
        return [
            (feed, lines_from_files(spark, path, feed.name in self.multiline))
            for feed, path in sources
        ]

    def layout(self, sources: Sequence[tuple[Feed, CsvLines]]) -> SchemaOptions:
        """Build the schema options, discovering extra columns from the headers if ``keep_further`` is set."""
        extra_columns = {
            feed.name: [
                name for name in collect_header_names(lines) if name not in feed.columns
            ]
            for feed, lines in sources
            if self.keep_further
        }
        return SchemaOptions(self.fractional, extra_columns)

    def fingerprint(self, spark: SparkSession, *settings: object) -> str:
        """Return a deterministic hash of the input file metadata and the settings, without opening any file."""
        files_df = union_all(
            load_files(spark, path, "binaryFile") for path in self.paths(spark)
        )
        metadata_hash = bit_xor(
            xxhash64(
                regexp_replace("path", "//[^/]*", ""), "length", "modificationTime"
            )
        )
        return files_df.agg(
            F.hex(xxhash64(metadata_hash, lit(repr((self, settings)))))
        ).first()[0]


def read_saved_kpis(spark: SparkSession, kpi_path: str) -> DataFrame:
    """Read order volumes from a saved KPI table, matching columns by header. Unparseable dates become null."""
    columns = {name: KPI_COLUMNS[name] for name in ("date", "total_orders")}
    return accepted(
        parse_records(
            lines_from_files(spark, VersionedOutput(spark, kpi_path).current()), columns
        )
    )


def _ingest_feeds(
    run: Run, raw_files: RawFiles
) -> tuple[list[DataFrame], SchemaOptions]:
    """Ingest both inputs as raw feeds. The records are written to storage first so the CSV is parsed only once."""
    scan_tasks = [
        partial(with_blocks, lines) for _, lines in raw_files.lines(run.spark)
    ]
    sources = list(zip(FEEDS, run_concurrently(run.spark, *scan_tasks)))
    schema_options = raw_files.layout(sources)

    def ingest_feed(feed: Feed, lines: CsvLines) -> DataFrame:
        columns = schema_options.widen(feed).columns
        path = run.publish(
            f"ingested_{feed.name}",
            partial(ingest, lines, columns, gathered=schema_options.gathered(feed)),
        )
        records_df = as_raw_feed(read_ingested(run.spark, columns, path))
        return convert_date_formats(records_df, feed, raw_files.date_layouts)

    return (
        run_concurrently(
            run.spark, *[partial(ingest_feed, *source) for source in sources]
        ),
        schema_options,
    )


def _publish_kpis(
    run: Run, feeds: list[DataFrame], schema_options: SchemaOptions
) -> str:
    """Publish the clean table and KPIs from one Parquet snapshot, so they stay consistent even across a restart."""
    clean_df = build_clean_table(*feeds, [schema_options.widen(feed) for feed in FEEDS])
    path = run.publish(f"{CLEAN_TABLE.name}_parquet", clean_df.write.parquet)
    # Source column names may differ only by case.
    snapshot_df = (
        with_settings(run.spark, {"spark.sql.caseSensitive": "true"})
        .read.schema(clean_df.schema)
        .parquet(path)
    )
    _, kpi_path = run_concurrently(
        run.spark,
        partial(
            run.publish,
            CLEAN_TABLE.name,
            partial(write_csv, schema_options.spread(snapshot_df)),
        ),
        partial(
            run.publish,
            KPI_TABLE.name,
            partial(
                write_report,
                compute_daily_kpis_from_clean(snapshot_df),
                order=asc("date"),
            ),
        ),
    )
    return kpi_path


def _publish_alerts(
    run: Run, saved_kpis: DataFrame, threshold: float, run_time: datetime | None
) -> None:
    drops_df = filter_drops(
        compare_with_previous(saved_kpis, tie_break=RECORD_ORDER), threshold
    )
    alerts_df = to_alert_log(drops_df, threshold, run_time)
    run.publish(
        ALERT_LOG.name, partial(write_report, alerts_df, order=asc_nulls_last("date"))
    )


def _monitor(
    run: Run,
    feeds: list[DataFrame],
    saved_kpis: DataFrame,
    threshold: float,
    run_time: datetime,
) -> None:
    write_quality_report = partial(
        write_report, quality_report(*feeds, run_time), order=report_order()
    )
    run_concurrently(
        run.spark,
        partial(run.publish, QUALITY_REPORT.name, write_quality_report),
        partial(_publish_alerts, run, saved_kpis, threshold, run_time),
    )


def run_kpi_job(
    spark: SparkSession, raw_files: RawFiles, output_dir: str
) -> SchemaOptions:
    """Clean and join the raw CSV feeds, and publish the clean table and the daily KPIs.

    Malformed lines are written to the ``outcome=quarantined`` partition of ``ingested_<feed>``. Returns the
    schema options of the clean table.
    """
    run = Run(spark, output_dir)
    feeds, schema_options = _ingest_feeds(run, raw_files)
    _publish_kpis(run, feeds, schema_options)
    return schema_options


def run_monitoring_job(
    spark: SparkSession,
    raw_files: RawFiles,
    kpi_path: str,
    output_dir: str,
    threshold: float = DROP_THRESHOLD,
    run_time: datetime | None = None,
) -> None:
    """Check the raw CSV feeds and the saved KPIs, and publish the quality report and the alert log."""
    schema_options = SchemaOptions(raw_files.fractional)
    feeds = [
        accepted(parse_records(lines, schema_options.widen(feed).columns))
        for feed, lines in raw_files.lines(spark)
    ]
    _monitor(
        Run(spark, output_dir),
        feeds,
        read_saved_kpis(spark, kpi_path),
        threshold,
        run_time or datetime.now(),
    )


def run_alert_job(
    spark: SparkSession,
    kpi_path: str,
    output_dir: str,
    threshold: float = DROP_THRESHOLD,
    run_time: datetime | None = None,
) -> None:
    """Publish the alert log using only the saved KPIs, for example to try a different threshold."""
    _publish_alerts(
        Run(spark, output_dir), read_saved_kpis(spark, kpi_path), threshold, run_time
    )


def run_full_refresh(
    spark: SparkSession,
    raw_files: RawFiles,
    output_dir: str,
    threshold: float = DROP_THRESHOLD,
    run_time: datetime | None = None,
    stop_after_kpis: bool = False,
) -> None:
    """Run the KPI job and then the monitoring job, and publish all four outputs.

    A rerun with the same input files and settings skips the completed outputs. If the files or settings have
    changed, all outputs are replaced.
    """
    run = Run(spark, output_dir, raw_files.fingerprint(spark, threshold, run_time))
    run_time = run_time or run.started_at()
    feeds, schema_options = _ingest_feeds(run, raw_files)
    kpi_path = _publish_kpis(run, feeds, schema_options)
    if not stop_after_kpis:
        _monitor(run, feeds, read_saved_kpis(spark, kpi_path), threshold, run_time)


def run_import_job(
    spark: SparkSession,
    raw_files: RawFiles,
    data_dir: str,
    run_time: datetime | None = None,
) -> None:
    """Append raw CSV records to the feed tables in ``data_dir``, which the queries read.

    ``seq`` continues from the current maximum and ``received_at`` is set to ``run_time``, so files that are
    imported twice look like resends. Malformed lines are quarantined as in the KPI job.
    """
    if raw_files.fractional or raw_files.keep_further:
        raise ValueError(
            "the feed tables hold whole quantities and the standard columns only"
        )
    received_at = timestamp_literal(run_time or datetime.now().replace(microsecond=0))
    feeds, _ = _ingest_feeds(Run(spark, data_dir), raw_files)
    for feed, records_df in zip(FEEDS, feeds):
        path, last_seq = feed_path(data_dir, feed), 0
        if SharedPath(spark, path).exists():
            last_seq = (
                read_feed(spark, data_dir, feed).agg(F.max("seq")).first()[0] or 0
            )
        numbered_df = with_window_measures(
            records_df, [], ["seq"], position=running_count()
        )
        output_df = numbered_df.withColumns(
            {"seq": col("position") + last_seq, "received_at": received_at}
        )
        output_df.select(*feed.stored_columns).write.mode("append").parquet(path)
