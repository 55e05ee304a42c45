"""Tests for multiline CSV records. The files are synthetic, and many are deliberately malformed."""

import gzip
import random
import re
from dataclasses import replace
from itertools import groupby

import pyarrow.parquet as pq

from dockledger.feeds import ORDERS
from dockledger.functions.csv_fields import NULL_TOKENS
from dockledger.jobs.batch import RawFiles, run_kpi_job
from dockledger.jobs.queries import wide_clean_job
from dockledger.quality.csv_files import audit_files
from dockledger.session import with_settings
from dockledger.sources import queries
from dockledger.sources import csv_records
from dockledger.sources.csv_lines import lines_from_files
from dockledger.sources.csv_records import accepted, parse_records
from tests.support import to_multiset, collect_row_multiset

FIELD_PATTERN = re.compile(
    r'(?:"((?:[^"]|"")*+)("?))?((?:[^,\r\n]|\r(?!\n))*)(,|\r?\n|\Z)'
)


def parse_expected_records(text):
    """Parse CSV text sequentially, yielding each record's fields, or None if its quoting is malformed."""
    fields, is_malformed = [], False
    for quoted, closing_quote, unquoted, delimiter in (
        match.groups() for match in FIELD_PATTERN.finditer(text.removeprefix("\N{BOM}"))
    ):
        fields.append(unquoted if quoted is None else quoted.replace('""', '"'))
        is_malformed |= (
            '"' in unquoted if quoted is None else bool(unquoted) or not closing_quote
        )
        if delimiter != ",":
            if len(fields) > 1 or quoted is not None or unquoted.strip(" "):
                yield None if is_malformed else fields
            fields, is_malformed = [], False


def build_expected_table(files, columns):
    for name, text in files.items():
        header, *records = parse_expected_records(text)
        for record_number, fields in enumerate(records, 1):
            if header and fields and len(fields) <= len(header):
                values = dict(reversed(list(zip(header, fields))))
                yield name, record_number, *[
                    None if values.get(column, "") in NULL_TOKENS else values[column]
                    for column in columns
                ]


def test_parsing_small_splits_matches_sequential_parsing(spark, tmp_path):
    rng = random.Random(3)
    fragments = ["x", "é", " ", ",", "\n", "\n", "\r\n", "\r", '"', '""', '\n"', '"\n']
    fragments += [',"a\n\nb"\n', '\n"' + "long\n" * 40 + '"\n']
    files = {
        f"{n}.csv": "a,b\n" + "".join(rng.choices(fragments, k=250)) + "\n"
        for n in range(4)
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    session = with_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "90",
            "spark.sql.files.maxPartitionNum": "9",
        },
    )
    parsed_df = parse_records(
        lines_from_files(session, str(tmp_path), multiline=True),
        {"a": "string", "b": "string"},
    )
    assert collect_row_multiset(accepted(parsed_df)) == to_multiset(
        build_expected_table(files, "ab")
    )
    assert parsed_df.count() == sum(
        len(list(parse_expected_records(text))) - 1 for text in files.values()
    )


def test_block_metadata_from_outline_matches_full_scan(spark, tmp_path):
    files = {
        "plain.csv": "a,b\n" + "1,\n" * 400,
        "blanks.csv": "\n" * 250 + "a,b\r\n" + "1,2\r\n \r\n" * 9 + "\n" * 250,
        "spanning.csv": '"a\nb",c\n1,2\n1,2\n"'
        + "long\n" * 100
        + '",3\n,\n4,5\n6,"never\nclosed\n',
        "header.csv": "a,b",
        "empty.csv": "",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    session = with_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "200",
            "spark.sql.files.maxPartitionNum": "4",
        },
    )
    lines = lines_from_files(session, str(tmp_path), multiline=True)
    assert lines.outline.where("source LIKE '%plain.csv'").count() <= 14
    outline_blocks = csv_records.describe_blocks(
        replace(lines, rows=lines.rows.limit(0))
    )
    full_scan_blocks = csv_records.describe_blocks(replace(lines, outline=None))
    assert sorted(outline_blocks.collect()) == sorted(full_scan_blocks.collect())


def test_audit_treats_multiline_records_like_single_lines(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'order_id,quantity\n"A\n\n1",1\nB,2' + ",surplus" * 99 + "\n   \nC\n"
    )
    audit = audit_files(lines_from_files(spark, str(tmp_path), multiline=True), ORDERS)
    assert collect_row_multiset(audit.drop("missing_columns")) == to_multiset(
        [("orders", "a.csv", 2, 1, 1, 1, 0)]
    )


def test_reads_underscore_prefixed_csv_files_but_skips_markers_and_hidden_paths(
    spark, tmp_path
):
    for name in (
        "a.csv",
        "_late 1%.csv",
        "week/_Late.CSV",
        "_SUCCESS",
        "_drafts/b.csv",
        "_drafts/_c.csv",
        ".d.csv",
    ):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("id\nA\n")
    (tmp_path / "_packed.csv.gz").write_bytes(gzip.compress(b"id\nA\n"))
    records = accepted(
        parse_records(lines_from_files(spark, str(tmp_path)), {"id": "string"})
    )
    expected_files = ("a.csv", "_late 1%.csv", "week/_Late.CSV", "_packed.csv.gz")
    assert collect_row_multiset(records) == to_multiset(
        (name, 1, "A") for name in expected_files
    )


def test_ingests_archived_files_regardless_of_name(run):
    file_names = ["_late.csv", "_SUCCESS", ".hidden", "a/b: c=%.csv"]
    content = ["quantity,remark\r", '0.5,"x\r', 'y"\r', "1e3"]
    lines = [(name, *line) for name in file_names for line in enumerate(content)]
    records = run("ingest_multiline_csv", multiline_lines=lines)
    assert collect_row_multiset(
        records, "file_name", "quantity", "remark"
    ) == to_multiset(
        (name, *values)
        for name in file_names
        for values in ((0.5, "x\r\ny"), (None, None))
    )
    assert run("ingest_multiline_csv").count() == 0


def read_archived_files(data_dir):
    lines = sorted(
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/multiline_csv_lines.parquet").to_pylist()
    )
    return {
        name: "".join(f"{row[2]}\n" for row in rows)
        for name, rows in groupby(lines, lambda row: row[0])
    }


def test_archive_ingestion_matches_sequential_parsing(spark, medium_dir):
    records = queries.ingest_multiline_csv(spark, medium_dir).drop("quantity")
    assert collect_row_multiset(records) == to_multiset(
        build_expected_table(read_archived_files(medium_dir), records.columns[2:])
    )


def test_publishes_extra_columns_from_latest_record_per_order(spark, medium_dir):
    columns = ["order_id", "quantity", "unit", "unit_price", "remark", "export_user"]
    latest_by_order = {
        record[2]: record[3:]
        for record in build_expected_table(read_archived_files(medium_dir), columns)
    }
    published_rows = (
        wide_clean_job(spark, medium_dir, runs=1)
        .select(*columns[:-1], "export_user_order")
        .collect()
    )
    assert len({row.order_id for row in published_rows}) > 0.8 * len(latest_by_order)
    assert all(
        row[1:]
        == (float(latest_by_order[row.order_id][0]), *latest_by_order[row.order_id][1:])
        for row in published_rows
    )


def test_csv_export_round_trips(spark, awkward_dir, tmp_path):
    exported_rows = (
        queries.export_orders_csv(spark, awkward_dir, str(tmp_path))
        .select("order_id", "status")
        .collect()
    )
    ingested_df = queries.ingest_multiline_csv(
        spark, awkward_dir, f"{tmp_path}/{ORDERS.table}"
    )
    expected = to_multiset(
        [None if value in NULL_TOKENS else value for value in row]
        for row in exported_rows
    )
    assert collect_row_multiset(ingested_df, "order_id", "status") == expected


def test_wide_file_does_not_pad_other_files_and_headers_are_read_once(
    spark, tmp_path, monkeypatch
):
    header = "order_id,order_date,expected_delivery_date,quantity,unit"
    values = "2024-01-01 08:00:00,2024-01-05,1,kg"
    (tmp_path / "orders").mkdir()
    (tmp_path / "orders/narrow.csv").write_text(f"{header}\nA,{values}\n")
    (tmp_path / "orders/wide.csv").write_text(
        f'{header},spare,remark\nB,{values},,"two\nlines"\n'
    )
    (tmp_path / "deliveries.csv").write_text("delivery_id,order_id\n")
    original_materialize = csv_records.materialize
    scans = []
    monkeypatch.setattr(
        csv_records,
        "materialize",
        lambda blocks: scans.append(blocks) or original_materialize(blocks),
    )
    files = RawFiles(
        f"{tmp_path}/orders",
        f"{tmp_path}/deliveries.csv",
        multiline=["orders"],
        keep_further=True,
    )
    run_kpi_job(spark, files, f"{tmp_path}/out")
    assert len(scans) == 2
    ingested_df = spark.read.parquet(f"{tmp_path}/out/ingested_orders/current").select(
        "order_id", "further_orders"
    )
    assert dict(ingested_df.collect()) == {"A": ["kg"], "B": ["kg", None, "two\nlines"]}
    clean_df = spark.read.csv(
        f"{tmp_path}/out/factory_orders_clean/current", header=True, multiLine=True
    )
    published_rows = clean_df.select("order_id", "unit", "spare", "remark").collect()
    assert sorted(published_rows) == [
        ("A", "kg", None, None),
        ("B", "kg", None, "two\nlines"),
    ]
