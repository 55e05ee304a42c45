"""Tests for CSV reading and writing, versioned output, the table store and scratch storage."""

import csv
import gzip
import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from dockledger.session import run_concurrently, with_settings
from dockledger.sources import csv_records
from dockledger.sources.csv_lines import lines_from_files
from dockledger.sources.csv_records import (
    accepted,
    ingest,
    parse_records,
    quarantined,
    read_ingested,
)
from dockledger.sources.csv_tables import export_in_order, read_csv_in_order
from dockledger.sources.scratch import materialize, scratch_scope
from dockledger.sources.store import Store, Table
from dockledger.sources.versions import VersionedOutput
from tests.support import to_multiset, make_df, collect_row_multiset

COLUMNS = {"id": "string", "units": "bigint"}
# Synthetic values that CSV writers and readers tend to alter.
EDGE_CASE_TEXTS = [
    " padded ",
    "NA",
    "#comment",
    "a,b",
    '"',
    '""',
    'say "hi"',
    "back\\slash\\",
    '\\"',
    "line\nbreak",
    "\r\nboth\r\n",
    "lone\rreturn",
    "\n",
    " ",
    "\t",
    "\U0001f4e6 仓库",
    "x" * 20_000,
    "id",
    "\N{BOM}mark",
    "nul\0byte",
]


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "in put/week 2").mkdir(parents=True)
    (tmp_path / "in put/a+1.csv").write_bytes(
        b'\xef\xbb\xbfid,units\r\nA,1\r\n\r\n"B,\r\nC\r\nD,4,5\r\nNA,6.0'
    )
    (tmp_path / "in put/week 2/b.csv.gz").write_bytes(
        gzip.compress(b'\nnote,units,id\nx,7,"E ""1"""\n')
    )
    ingest(
        lines_from_files(spark, str(tmp_path / "in put")),
        COLUMNS,
        str(tmp_path / "table"),
    )
    parsed_df = read_ingested(spark, COLUMNS, str(tmp_path / "table"))
    assert collect_row_multiset(accepted(parsed_df)) == to_multiset(
        [
            ("a+1.csv", 1, "A", 1),
            ("a+1.csv", 3, "C", None),
            ("a+1.csv", 5, None, 6),
            ("week 2/b.csv.gz", 1, 'E "1"', 7),
        ]
    )
    assert collect_row_multiset(quarantined(parsed_df)) == to_multiset(
        [("a+1.csv", 2, '"B,'), ("a+1.csv", 4, "D,4,5")]
    )


def test_header_and_record_numbers_are_preserved_across_input_splits(spark, tmp_path):
    (tmp_path / "big.csv").write_text(
        "units,id\n" + "".join(f"{number},x\n\n" for number in range(1, 5001))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    lines = lines_from_files(session, str(tmp_path / "big.csv"))
    assert lines.rows.select("block").distinct().count() > 10
    assert collect_row_multiset(accepted(parse_records(lines, COLUMNS))) == to_multiset(
        ("big.csv", n, "x", n) for n in range(1, 5001)
    )


def test_reducing_parallelism_between_scans_does_not_change_records(spark, tmp_path):
    (tmp_path / "big.csv").write_text(
        "units,id\n" + "".join(f"{number},x\n" for number in range(1, 2001))
    )
    parallelism_key = "spark.sql.leafNodeDefaultParallelism"
    session = with_settings(
        spark, {"spark.sql.files.openCostInBytes": "1", parallelism_key: "7"}
    )
    records_df = accepted(
        parse_records(lines_from_files(session, str(tmp_path)), COLUMNS)
    )
    records_df.sparkSession.conf.set(parallelism_key, "3")
    assert collect_row_multiset(records_df) == to_multiset(
        ("big.csv", n, "x", n) for n in range(1, 2001)
    )


@pytest.mark.parametrize(("max_blocks", "is_shuffled"), [(1, False), (0, True)])
def test_parsing_shuffles_only_above_broadcast_block_limit(
    spark, tmp_path, capsys, monkeypatch, max_blocks, is_shuffled
):
    monkeypatch.setattr(csv_records, "MAX_BROADCAST_BLOCKS", max_blocks)
    (tmp_path / "a.csv").write_text("id,units\n\nA,1\n \nB,2\n")
    records_df = accepted(
        parse_records(lines_from_files(spark, str(tmp_path)), COLUMNS)
    )
    records_df.explain()
    assert ("Exchange hashpartitioning" in capsys.readouterr().out) == is_shuffled
    assert collect_row_multiset(records_df) == to_multiset(
        [("a.csv", 1, "A", 1), ("a.csv", 2, "B", 2)]
    )


def test_export_preserves_order_and_values_for_spark_and_stdlib_readers(
    spark, tmp_path
):
    texts = EDGE_CASE_TEXTS * 5
    positions = random.Random(1).sample(range(len(texts)), len(texts))
    folder = export_in_order(
        make_df(spark, id=texts, units=positions, seq=positions),
        str(tmp_path),
        COLUMNS,
        "seq",
    )
    expected = sorted(zip(positions, texts))
    round_trip_df = read_csv_in_order(spark, folder, COLUMNS)
    assert collect_row_multiset(round_trip_df) == to_multiset(
        (position + 1, text, position) for position, text in expected
    )
    records = []
    for part_file in sorted(Path(folder).glob("*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            records += [
                (int(record["units"]), record["id"]) for record in csv.DictReader(file)
            ]
    assert records == expected


def test_multiline_mode_allows_newlines_in_quoted_fields(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,units\n"two\nlines, ""quoted""",1\nNA,2\n')
    (tmp_path / "b.csv").write_bytes(b"units,id\r\n3,C\r\n")
    records_df = accepted(
        parse_records(lines_from_files(spark, str(tmp_path), multiline=True), COLUMNS)
    )
    assert collect_row_multiset(records_df) == to_multiset(
        [
            ("a.csv", 1, 'two\nlines, "quoted"', 1),
            ("a.csv", 2, None, 2),
            ("b.csv", 1, "C", 3),
        ]
    )


def test_failed_write_leaves_current_version_unchanged(spark, tmp_path):
    def write_and_fail(folder):
        spark.range(9).write.parquet(folder)
        raise OSError("disk full")

    versions = VersionedOutput(spark, str(tmp_path))
    with pytest.raises(OSError, match="disk full"):
        versions.publish(write_and_fail)
    with pytest.raises(FileNotFoundError):
        versions.current()
    published_folder = versions.publish(spark.range(3).write.parquet, "first")
    with pytest.raises(OSError, match="disk full"):
        versions.publish(write_and_fail, "second")
    assert (versions.current(), versions.published_by()) == (published_folder, "first")
    assert versions.outdated_folders() == [f"{tmp_path}/_v000001"]


def test_current_folder_contains_only_latest_export(spark, tmp_path):
    (tmp_path / "mine.txt").write_text("kept")
    for units in ([1, 2, 3], [4]):
        export_in_order(make_df(spark, units=units), str(tmp_path), ["units"], "units")
    assert collect_row_multiset(
        spark.read.csv(f"{tmp_path}/current", header=True)
    ) == to_multiset([["4"]])
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "_v000001",
        "current",
        "mine.txt",
    ]


def test_publish_refuses_to_move_unmanaged_folder(spark, tmp_path):
    (tmp_path / "current").mkdir()
    with pytest.raises(FileExistsError, match="in the way"):
        VersionedOutput(spark, str(tmp_path)).publish(spark.range(1).write.parquet)


def test_appended_folders_use_tiered_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("dockledger.sources.store.FOLDERS_PER_MERGE", 2)
    table = Table("numbers", {"id": "bigint"})
    for number in range(12):
        store = Store(spark, str(tmp_path))
        with store.transaction():
            store.append(table, spark.range(number, number + 1, numPartitions=1))
        assert len(store.folders(table)) == number.bit_count() + 1
    assert collect_row_multiset(store.read(table)) == to_multiset(zip(range(12)))


def test_store_commits_tables_and_marks_atomically(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    table = Table("numbers", {"id": "bigint"})
    with store.transaction():
        store.append(table, spark.range(2))
        store.marks["loads"] = 1
    with pytest.raises(OSError, match="stopped"), store.transaction():
        store.append(table, spark.range(5))
        store.marks["loads"] = 2
        raise OSError("stopped")
    for reader in (store, Store(spark, str(tmp_path))):
        assert (reader.marks, reader.read(table).count()) == ({"loads": 1}, 2)


def test_conflicting_commit_from_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    with first_writer.transaction():
        first_writer.marks["by"] = "first"
    with pytest.raises(FileExistsError), second_writer.transaction():
        second_writer.marks["by"] = "second"


def test_replace_periods_rejects_rows_outside_target_partitions(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    table = Table("days", {"day": "date"}, "day", "day")
    with pytest.raises(ValueError, match="outside"), store.transaction():
        store.replace_periods(
            table, make_df(spark, day=[date(2024, 1, 2)]), [date(2024, 1, 1)]
        )


def test_only_replaced_partitions_become_outdated(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    table = Table("days", {"day": "date"}, "day", "day")
    jan_1, jan_2 = date(2024, 1, 1), date(2024, 1, 2)
    with store.transaction():
        store.replace(table, make_df(spark, day=[jan_1, jan_2]))
    replaced_folders = store.folders(table, [jan_2])
    with store.transaction():
        store.replace_periods(table, make_df(spark, day=[jan_2]), [jan_2])
        assert Store(spark, str(tmp_path)).outdated_folders() == []
    assert store.outdated_folders() == replaced_folders


def test_scratch_tables_are_written_to_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    with scratch_scope():
        [materialized_df] = run_concurrently(
            session, lambda: materialize(with_settings(session, {}).range(3))
        )
        assert materialized_df.agg(F.sum("id")).first()[0] == 3
        assert list(tmp_path.iterdir())
    assert not list(tmp_path.iterdir())
    assert all(
        str(tmp_path) in file for file in materialize(session.range(3)).inputFiles()
    )
