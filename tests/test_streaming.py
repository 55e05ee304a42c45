"""Micro-batch tests for streaming jobs: output timing, boundary conditions and crash recovery."""

import os
from datetime import date, datetime
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from dockledger.cli import main
from dockledger.feeds import FEEDS
from dockledger.streaming import deadlines, intake, views, windows
from dockledger.streaming.replay import replay
from tests.support import (
    to_multiset,
    delivery,
    make_feed_table,
    order,
    collect_row_multiset,
    write_feeds,
)


class StreamHarness:
    """Writes records to a streaming job's inbox and restarts the job for each batch."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.seqs = count(1)
        for feed in FEEDS:
            (folder / "inbox" / feed.name).mkdir(parents=True)

    def job(self, job_class):
        return job_class(
            self.spark, str(self.folder / "inbox"), str(self.folder / "job")
        )

    def land(self, orders=(), deliveries=()):
        for feed, records in zip(FEEDS, (orders, deliveries)):
            table = make_feed_table(
                feed, [{"seq": next(self.seqs), **record} for record in records]
            )
            pq.write_table(
                table, self.folder / "inbox" / feed.name / f"{next(self.seqs)}.parquet"
            )

    def send(self, job_class, orders=(), deliveries=()):
        self.land(orders, deliveries)
        job = self.job(job_class)
        job.catch_up()
        return job.result()


@pytest.fixture
def stream(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def received_at(day, time="00:00:00"):
    return {"received_at": f"2024-01-{day:02d} {time}"}


def test_records_are_processed_exactly_once_despite_crash_before_or_after_commit(
    stream,
):
    class CrashBeforeCommit(views.QualityReport):
        def apply(self, batch):
            super().apply(batch)
            raise OSError("stopped")

    class CrashAfterCommit(views.QualityReport):
        def _commit(self, batch, batch_id):
            super()._commit(batch, batch_id)
            raise OSError("stopped")

    with pytest.raises(StreamingQueryException, match="stopped"):
        stream.send(
            CrashBeforeCommit,
            [order("A"), order("A", quantity=0)],
            [delivery("d1", "B")],
        )
    with pytest.raises(StreamingQueryException, match="stopped"):
        stream.job(CrashAfterCommit).catch_up()
    assert [
        row.failed_count for row in stream.job(views.QualityReport).result().collect()
    ] == [1, 0, 1, 1]
    report_df = stream.send(views.QualityReport, [order("A"), order("B")])
    assert [row.failed_count for row in report_df.collect()] == [2, 0, 1, 0]


def test_each_csv_file_is_ingested_once_with_its_own_header(stream):
    files = {
        "b.csv": 'order_id,quantity\nA,1\n"cut off\n',
        "a.csv": "quantity,order_id\n2,B\n",
    }
    for name, text in files.items():
        (stream.folder / "inbox/orders" / name).write_text(text)
        job = stream.job(intake.CsvIngest)
        job.catch_up()
    assert collect_row_multiset(
        job.result(), "file_name", "order_id", "quantity"
    ) == to_multiset([("b.csv", "A", 1), ("a.csv", "B", 2)])
    assert collect_row_multiset(job.store.read(job.quarantine)) == to_multiset(
        [("b.csv", 2, '"cut off')]
    )


def test_repeated_retries_are_deduplicated_until_state_expires(stream):
    stream.send(
        intake.DropResends, [order("A", **received_at(1)), order("A", **received_at(2))]
    )
    stream.send(
        intake.DropResends,
        [
            order("A", **received_at(2)),
            order("A", **received_at(3)),
            order("A", **received_at(4, "00:00:01")),
        ],
    )
    stream.send(
        intake.DropResends,
        [order("A", **received_at(4, "00:00:01")), order("B", **received_at(20))],
    )
    deduplicated_df = stream.send(intake.DropResends, [order("B", **received_at(20))])
    assert collect_row_multiset(deduplicated_df, "received_at") == to_multiset(
        [
            [datetime(2024, 1, 1)],
            [datetime(2024, 1, 4, 0, 0, 1)],
            [datetime(2024, 1, 20)],
        ]
    )
    state_df = stream.spark.read.load(
        stream.job(intake.DropResends).checkpoint, "statestore"
    )
    assert {row.key.order_id for row in state_df.collect()} == {"B"}


def test_delivery_joins_late_arriving_order_and_stale_duplicate_is_ignored(stream):
    assert stream.send(
        views.CleanOrders, deliveries=[delivery("d1", "A", seq=50)]
    ).isEmpty()
    clean_df = stream.send(
        views.CleanOrders, [order("A")], [delivery("d1", "B", seq=40)]
    )
    assert collect_row_multiset(clean_df, "order_id", "delivery_id") == to_multiset(
        [("A", "d1")]
    )
    clean_df = stream.send(
        views.CleanOrders,
        deliveries=[delivery("d1", "A", delivered_quantity=0, seq=60)],
    )
    assert collect_row_multiset(clean_df, "order_id", "delivery_id") == to_multiset(
        [("A", None)]
    )


def test_volume_alert_is_emitted_once_when_daily_window_closes(stream):
    def make_order(order_id, day, *received_at_args):
        return order(
            order_id,
            order_date=f"2024-01-{day:02d} 08:00:00",
            **received_at(*received_at_args),
        )

    future_dated_order = order("X", order_date="2204-01-01 08:00:00", **received_at(2))
    stream.send(
        windows.VolumeAlerts,
        [
            *[make_order(order_id, 1, 2) for order_id in "ABCD"],
            future_dated_order,
            make_order("E", 2, 3),
        ],
    )
    assert stream.send(
        windows.VolumeAlerts, [make_order("E", 2, 3), make_order("F", 2, 3, "23:59:59")]
    ).isEmpty()
    expected_alert = (date(2024, 1, 2), 2, 4, -0.5)
    assert collect_row_multiset(
        stream.send(windows.VolumeAlerts, [make_order("too late", 2, 4)])
    ) == to_multiset([expected_alert])
    assert collect_row_multiset(
        stream.job(windows.VolumeAlerts).finish()
    ) == to_multiset([expected_alert, (date(2204, 1, 1), 1, 2, -0.5)])


def test_record_exactly_48_hours_late_counts_in_all_its_windows(stream):
    for _ in range(2):
        stream.send(
            windows.DefectWindows,
            [
                order(
                    "A", order_date="2024-01-03 05:59:59", **received_at(3, "05:59:59")
                )
            ],
        )
    late_order = order(
        "B",
        plant_id="late",
        order_date="2024-01-01 05:59:59",
        **received_at(3, "05:59:59"),
    )
    assert (
        stream.send(windows.DefectWindows, [late_order])
        .where("plant_id = 'late'")
        .count()
        == 4
    )


def test_gap_of_exactly_30_minutes_extends_session_across_batches(stream):
    stream.send(
        windows.FeedSessions,
        [
            order("A", **received_at(1)),
            order("B", plant_id=None, **received_at(1, "00:30:00")),
        ],
    )
    sessions_df = stream.send(
        windows.FeedSessions,
        [
            order("C", **received_at(1, "00:30:00")),
            order("D", **received_at(1, "01:00:01")),
        ],
    )
    assert collect_row_multiset(sessions_df, "plant_id", "records") == to_multiset(
        [("P1", 2), ("P1", 1), (None, 1)]
    )


def test_orphans_are_not_reported_while_order_feed_lags(stream):
    deliveries = [
        delivery("d1", "A", **received_at(1)),
        delivery("d2", "B", **received_at(1)),
        delivery("d3", "C", **received_at(9)),
    ]
    assert stream.send(
        deadlines.OrphanWait, [order("Z", **received_at(2))], deliveries
    ).isEmpty()
    orphans_df = stream.send(
        deadlines.OrphanWait,
        [order("A", **received_at(2)), order("B", **received_at(2, "00:00:01"))],
    )
    assert collect_row_multiset(orphans_df, "delivery_id") == to_multiset([["d2"]])
    for _ in range(2):
        assert collect_row_multiset(
            stream.job(deadlines.OrphanWait).finish(), "delivery_id"
        ) == to_multiset([["d2"], ["d3"]])


def test_overdue_notice_is_emitted_once_and_never_retracted(stream):
    orders = [
        order("A"),
        order("B"),
        order("A", expected_delivery_date="2024-03-01", **received_at(7)),
    ]
    deliveries = [
        delivery("d1", "B", **received_at(5, "23:59:59")),
        delivery("d2", "A", **received_at(6)),
        delivery("d3", "C", **received_at(7)),
    ]
    expected_notices = to_multiset([("A", "S1", datetime(2024, 1, 6))])
    assert (
        collect_row_multiset(stream.send(deadlines.OverdueOrders, orders, deliveries))
        == expected_notices
    )
    orders = [order("A", **received_at(8))]
    deliveries = [delivery("d4", "A", **received_at(8))]
    assert (
        collect_row_multiset(stream.send(deadlines.OverdueOrders, orders, deliveries))
        == expected_notices
    )


@pytest.mark.parametrize(
    ("job", "shown"),
    [("quality-report", "1|  FAIL"), ("feed-sessions", "10:00:00|      2")],
)
def test_cli_resumes_from_checkpointed_state(stream, capsys, job, shown):
    for _ in range(2):
        stream.land([order("A")])
        main(
            [
                "stream",
                job,
                f"--inbox={stream.folder}/inbox",
                f"--store={stream.folder}/job",
            ]
        )
    assert shown in capsys.readouterr().out
    assert list((stream.folder / "job/checkpoint/state").rglob("*.changelog"))


def test_replay_uses_rocksdb_state_store(spark, tmp_path):
    class OffsetLogInspectionJob(deadlines.OrphanWait):
        def finish(self):
            return self.spark.read.text(f"{self.checkpoint}/offsets/0", wholetext=True)

    offsets_df = replay(
        spark,
        write_feeds(tmp_path, [order("A")], [delivery("d1", "B")]),
        OffsetLogInspectionJob,
        1,
    )
    assert "RocksDBStateStoreProvider" in offsets_df.first().value


def test_backlog_is_processed_in_multiple_batches_and_output_is_compacted(
    stream, monkeypatch
):
    monkeypatch.setattr("dockledger.sources.store.FOLDERS_PER_MERGE", 2)
    for day in range(1, 6):
        path = stream.folder / f"inbox/orders/{day}.parquet"
        records = [
            order("resent", seq=2 * day, **received_at(day)),
            order(f"O{day}", seq=2 * day + 1, **received_at(day)),
        ]
        pq.write_table(make_feed_table(FEEDS[0], records), path)
        os.utime(path, (day, day))
    job = intake.DropResends(
        stream.spark,
        f"{stream.folder}/inbox",
        f"{stream.folder}/job",
        max_batch_bytes=1,
    )
    job.catch_up()
    assert collect_row_multiset(job.result(), "seq") == to_multiset(
        zip([2, 3, 5, 7, 9, 11])
    )
    assert (job.store.marks["batch"], len(job.store.folders(job.passed))) == (4, 2)


def test_expired_windows_are_evicted_from_state(stream):
    for day in (1, 10, 10):
        counts_df = stream.send(
            windows.DefectWindows,
            [order("A", order_date=f"2024-01-{day:02d} 00:00:00", **received_at(day))],
        )
    state_df = stream.spark.read.load(
        stream.job(windows.DefectWindows).checkpoint, "statestore"
    )
    assert (counts_df.count(), state_df.count()) == (8, 4)


def test_hidden_input_file_triggers_warning(stream):
    (stream.folder / "inbox/orders/_late.csv").write_text("order_id\nA\n")
    with pytest.warns(UserWarning, match="_late.csv"):
        stream.job(intake.CsvIngest).plan()
