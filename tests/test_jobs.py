"""CLI tests for the batch jobs, using synthetic CSV files and hand-computed results."""

import csv
from datetime import date
from pathlib import Path

import pytest

from dockledger import catalog
from dockledger.cli import main
from dockledger.incremental.tables import DAILY_KPI, DAILY_COUNTS
from dockledger.jobs import batch
from dockledger.jobs.outputs import (
    ALERT_LOG,
    CLEAN_TABLE,
    KPI_TABLE,
    OUTPUTS,
    QUALITY_REPORT,
    control_totals,
)
from dockledger.sources.store import Store
from tests.support import to_multiset, collect_row_multiset

ORDERS_CSV = """\
order_id,plant_id,supplier_id,material_id,order_date,expected_delivery_date,quantity,status,updated_at
A,P1,S1,M1,2024-01-01 08:00:00,2024-01-05,10,Open,2024-01-03 00:00:00
A,P1,S1,M1,2024-01-01 08:00:00,2024-01-05,20,"created ",2024-01-02 00:00:00
B,P1,S1,M1,2024-01-01 09:00:00,2024-01-05,10,Open,2024-01-02 00:00:00
B,P1,S1,M1,2024-01-01 09:00:00,2024-01-05,-10,Open,2024-01-02 00:00:00
C,P1,NA,M1,2024-01-01 10:00:00,2024-01-05,5,In Progress,not-a-date
D,P1,S1,M1,2024-01-01 11:00:00,2024-01-05,5,IN_PROGRESS,2024-01-02 00:00:00
E,P1,S1,M1,not-a-date,2024-01-05,5,Open,2024-01-02 00:00:00
F,P1,S1,M1,2024-01-03 08:00:00,2024-01-07,,Open,2024-01-04 00:00:00
G,P1,S1,M1,2024-01-03 08:00:00,2024-01-07,0,Open,2024-01-04 00:00:00
H,P1,S1,M1,2024-01-03 08:00:00,2024-01-07,7.0,,2024-01-04 00:00:00
,P1,S1,M1,2024-01-03 08:00:00,2024-01-07,1,Open,2024-01-04 00:00:00
,P1,S1,M1,2024-01-03 08:00:00,2024-01-07,1,Open,2024-01-04 00:00:00
"""
DELIVERIES_CSV = """\
delivery_id,order_id,delivery_date,delivered_quantity,delivery_status,updated_at
d1,A,2024-01-04 20:00:00,20,Late,2024-01-09 00:00:00
d2,C,2024-01-05 19:00:00,2,ONTIME,2024-01-09 00:00:00
d3,C,2024-01-06 07:00:00,3,Late,2024-01-09 00:00:00
d3,C,2024-01-08 07:00:00,3," completed ",2024-01-09 00:00:00
d4,D,2024-01-05 08:00:00,-5,Delivered,2024-01-09 00:00:00
d5,B,2024-01-05 08:00:00,10,Delivered,2024-01-09 00:00:00
d6,Z,2024-01-05 08:00:00,10,Delivered,2024-01-09 00:00:00
d7,,2024-01-05 08:00:00,10,Delivered,2024-01-09 00:00:00
"""
RUN_TIME = "2024-04-01 06:00:00"


@pytest.fixture
def places(spark, tmp_path):
    """Write both input CSV files and return CLI options for their paths and the output directory."""
    (tmp_path / "orders.csv").write_text(ORDERS_CSV)
    (tmp_path / "deliveries.csv").write_text(DELIVERIES_CSV)
    return [
        f"--orders={tmp_path}/orders.csv",
        f"--deliveries={tmp_path}/deliveries.csv",
        f"--output={tmp_path}/out",
    ]


def read_published_lines(tmp_path: Path, name: str) -> list[str]:
    [part_file] = (tmp_path / "out" / name / "current").glob("*.csv")
    return part_file.read_text().splitlines()


def count_output_versions(tmp_path: Path) -> list[int]:
    return [len(list((tmp_path / "out" / output.name).iterdir())) for output in OUTPUTS]


def test_kpi_and_monitoring_jobs_publish_all_four_tables(spark, tmp_path, places):
    main(["kpi", *places])
    main(
        [
            "monitor",
            *places,
            f"--kpis={tmp_path}/out/daily_factory_kpi",
            f"--run-time={RUN_TIME}",
        ]
    )
    columns = [
        "order_id",
        "quantity",
        "status",
        "delivery_id",
        "delivery_status",
        "delivery_delay_days",
        "on_time_flag",
    ]
    assert collect_row_multiset(
        CLEAN_TABLE.read(spark, f"{tmp_path}/out"), *columns, "has_delivery"
    ) == to_multiset(
        [
            ("A", 20, "CREATED", "d1", "LATE", -1, 1, 1),
            ("C", 5, "IN_PROGRESS", "d2", "ON_TIME", 0, 1, 1),
            ("C", 5, "IN_PROGRESS", "d3", "DELIVERED", 3, 0, 1),
            ("D", 5, "UNKNOWN", None, None, None, 0, 0),
            ("H", 7, "UNKNOWN", None, None, None, 0, 0),
        ]
    )
    assert read_published_lines(tmp_path, KPI_TABLE.name) == [
        ",".join(KPI_TABLE.columns),
        "2024-01-01,3,3,0.5,0.67",
        "2024-01-03,1,0,0.0,",
    ]
    assert read_published_lines(tmp_path, QUALITY_REPORT.name)[1:] == [
        f"duplicate_order_id_check,factory_orders_raw,3,FAIL,{RUN_TIME}",
        f"missing_supplier_id_check,factory_orders_raw,1,FAIL,{RUN_TIME}",
        f"invalid_order_quantity_check,factory_orders_raw,2,FAIL,{RUN_TIME}",
        f"orphan_delivery_check,factory_deliveries_raw,1,FAIL,{RUN_TIME}",
    ]
    message = (
        "Daily total_orders dropped by more than 40% compared with the previous day."
    )
    assert read_published_lines(tmp_path, ALERT_LOG.name)[1:] == [
        f"{RUN_TIME},ORDER_VOLUME_DROP,2024-01-03,1,3.0,-0.6667,{message}"
    ]


def test_kpi_job_accepts_custom_date_format(tmp_path, places, capsys):
    (tmp_path / "orders.csv").write_text(
        ORDERS_CSV.replace(",2024-01-05,", ",01/05/2024,")
    )
    main(["kpi", *places, "--date-layout=expected_delivery_date=MM/dd/yyyy"])
    assert read_published_lines(tmp_path, KPI_TABLE.name)[1:] == [
        "2024-01-01,3,3,0.5,0.67",
        "2024-01-03,1,0,0.0,",
    ]
    with pytest.raises(SystemExit):
        main(["kpi", *places, "--date-layout=due=MM/dd/yyyy"])
    assert "not a date column: due" in capsys.readouterr().err


def test_fractional_quantities_and_extra_columns_are_preserved_when_enabled(
    tmp_path, places
):
    header, first, second, *_ = ORDERS_CSV.splitlines()
    records = [
        f"{header},price,Price,note,order_day",
        f"{first},1,2,old,x",
        f'{second},9.90,NA,"two\nlines"',
    ]
    (tmp_path / "orders.csv").write_text("\n".join(records).replace(",20,", ",12.5,"))
    (tmp_path / "deliveries.csv").write_text(
        f"note,{DELIVERIES_CSV.splitlines()[0]}\nwet,d1,A,2024-01-04 20:00:00,0.5"
    )
    main(["kpi", *places, "--multiline", "--fractional", "--keep-further"])
    part_files = (tmp_path / "out" / CLEAN_TABLE.name / "current").glob("*.csv")
    [row] = [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines(keepends=True))
    ]
    extra_columns = {
        "price": "9.90",
        "Price": "",
        "note_order": "two\nlines",
        "order_day_order": "",
        "note_delivery": "wet",
    }
    assert list(row) == [*CLEAN_TABLE.columns, *extra_columns]
    assert (
        row.items()
        >= {"quantity": "12.5", "delivered_quantity": "0.5", **extra_columns}.items()
    )
    assert read_published_lines(tmp_path, KPI_TABLE.name)[1:] == [
        "2024-01-01,1,1,1.0,-1.0"
    ]


def test_wide_report_suffixes_export_user_by_feed_and_fills_missing_columns_with_null(
    run,
):
    header, first, *_ = ORDERS_CSV.splitlines()
    orders = [
        f"{header},export_user,unit",
        f"{first},ann,kg".replace(",10,", ",123456789012.25,"),
    ]
    wide_df = run(
        "wide_clean_job",
        multiline_lines=[("_late.csv", *line) for line in enumerate(orders)],
        delivery_lines=[
            ("a.csv", *line) for line in enumerate(DELIVERIES_CSV.splitlines())
        ],
    )
    columns = [
        "quantity",
        "unit",
        "remark",
        "export_user_order",
        "export_user_delivery",
        "delivered_quantity",
    ]
    assert [tuple(row) for row in wide_df.select(columns).collect()] == [
        (123456789012.25, "kg", None, "ann", None, 20.0)
    ]


def test_refresh_resumes_after_crash_and_restarts_on_new_input(
    spark, tmp_path, places, monkeypatch
):
    def write_partial_and_crash(report_df, output_dir, order):
        report_df.limit(1).write.csv(output_dir, header=True)
        raise OSError("lost the cluster")

    def read_published_totals():
        return collect_row_multiset(
            control_totals(spark, f"{tmp_path}/out"), "row_count", "control_total"
        )

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="lost the cluster"
    ):
        patch.setattr(batch, "write_report", write_partial_and_crash)
        main(["refresh", *places])
    main(["refresh", *places])
    main(["refresh", *places])
    assert count_output_versions(tmp_path) == [1, 2, 1, 1]
    assert read_published_totals() == to_multiset([(5, 3), (2, 3), (4, 7), (1, 1)])

    (tmp_path / "deliveries.csv").write_text(DELIVERIES_CSV.splitlines()[0])
    main(["refresh", *places])
    assert read_published_totals() == to_multiset([(4, 0), (2, 0), (4, 6), (1, 1)])


@pytest.mark.parametrize("command", ["kpi", "refresh"])
def test_job_fails_before_writing_when_input_is_missing(
    tmp_path, places, command, capsys
):
    with pytest.raises(SystemExit):
        main([command, *places, f"--deliveries={tmp_path}/absent"])
    assert "nothing to read" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("saved", "expected"),
    [
        (["2024-01-01,50", "2024-01-02,30"], []),
        (
            ["2024-01-01,100000", "2024-01-02,59999"],
            [(date(2024, 1, 2), 59999, 100000.0, -0.4)],
        ),
        (
            ["2024-01-01,5", "2024-01-02,0", "2024-01-03,0", "2024-01-04,5"],
            [(date(2024, 1, 2), 0, 5.0, -1.0)],
        ),
        (
            ["someday,10", "2024-02-04,44", "2024-01-18,28", "2024-01-17,51"],
            [(date(2024, 1, 18), 28, 51.0, -0.451), (None, 10, 44.0, -0.7727)],
        ),
        ([], []),
    ],
    ids=[
        "exactly the threshold",
        "judged before rounding",
        "zero volumes",
        "unsorted with a bad date",
        "empty",
    ],
)
def test_alerts_from_saved_kpi_file(spark, tmp_path, saved, expected):
    (tmp_path / "kpi.csv").write_text("\n".join(["date,total_orders", *saved]))
    main(["alerts", f"--kpis={tmp_path}/kpi.csv", f"--output={tmp_path}/out"])
    alerts_df = ALERT_LOG.read(spark, f"{tmp_path}/out")
    assert collect_row_multiset(
        alerts_df, "date", "current_value", "previous_value", "pct_change"
    ) == to_multiset(expected)
    assert read_published_lines(tmp_path, ALERT_LOG.name)[0] == ",".join(
        ALERT_LOG.columns
    )


def test_alert_message_includes_threshold(spark, tmp_path):
    (tmp_path / "kpi.csv").write_text(
        "total_orders,date\n10,2024-01-01\n8,2024-01-02\n"
    )
    main(
        [
            "alerts",
            f"--kpis={tmp_path}/kpi.csv",
            f"--output={tmp_path}/out",
            "--threshold=-0.125",
        ]
    )
    assert (
        "more than 12.5% compared" in read_published_lines(tmp_path, ALERT_LOG.name)[1]
    )


def test_query_command_accepts_settings_and_saves_result(
    spark, small_dir, tmp_path, capsys
):
    command = ["query", "preview_first_rows", f"--data={small_dir}"]
    main([*command, "--set", "rows=2", f"--save-to={tmp_path}/first"])
    assert spark.read.parquet(f"{tmp_path}/first").count() == 2
    for invalid_arg, expected_error in (
        (f"--save-to={tmp_path}/first", "already exists"),
        ("--set=row=2", "it has: rows"),
    ):
        with pytest.raises(SystemExit):
            main([*command, invalid_arg])
        assert expected_error in capsys.readouterr().err


def test_list_command_shows_all_queries(capsys):
    main(["list"])
    assert set(catalog.all_queries()) <= set(capsys.readouterr().out.split())


def test_describe_command_shows_query_settings(capsys):
    main(["describe", "volume_drop_alerts"])
    assert "--set threshold=...  (default: -0.4)" in capsys.readouterr().out


def test_landed_files_are_audited(spark, tmp_path, places):
    (tmp_path / "deliveries.csv").write_text(
        '\ndelivery_id,order_id,note\nd1,A\n  \nd2,"B\nd3,C,x\n'
    )
    main(["audit", *places[:2], f"--save-to={tmp_path}/audit"])
    missing_columns = "delivery_date,delivered_quantity,delivery_status,updated_at"
    assert collect_row_multiset(spark.read.parquet(f"{tmp_path}/audit")) == to_multiset(
        [
            ("orders", "orders.csv", 12, 0, 0, 0, "", 0),
            ("deliveries", "deliveries.csv", 2, 1, 1, 2, missing_columns, 1),
        ]
    )


def test_imported_files_update_stored_table_and_leave_outdated_directories(
    spark, tmp_path, places, capsys
):
    def import_and_update(run_time):
        main(
            ["import", *places[:2], f"--data={tmp_path}/data", f"--run-time={run_time}"]
        )
        main(["update", "kpis", f"--data={tmp_path}/data", f"--store={tmp_path}/store"])
        return Store(spark, f"{tmp_path}/store")

    initial_store = import_and_update("2024-02-01")
    header, *records = ORDERS_CSV.splitlines()
    (tmp_path / "orders.csv").write_text(f"{header}\n{records[2]}\n")
    kpis_with_order_b = import_and_update("2024-02-02").read(DAILY_KPI)
    assert collect_row_multiset(
        kpis_with_order_b, *KPI_TABLE.columns, "revisions"
    ) == to_multiset(
        [(date(2024, 1, 1), 4, 4, 0.6, 0.5, 2), (date(2024, 1, 3), 1, 0, 0.0, None, 1)]
    )
    main(["outdated", f"{tmp_path}/store"])
    assert capsys.readouterr().out.split() == [
        *initial_store.folders(DAILY_COUNTS),
        *initial_store.folders(DAILY_KPI),
    ]
    with pytest.raises(SystemExit):
        main(
            ["update", "clean", f"--data={tmp_path}/data", f"--store={tmp_path}/store"]
        )
    assert "each table needs its own" in capsys.readouterr().err
