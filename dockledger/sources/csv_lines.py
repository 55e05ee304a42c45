"""Read CSV lines in file order from a directory or an archive table.

Files are split into blocks of bounded size, so a large file can be read by many tasks in parallel.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, replace
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    row_number,
    struct,
    unhex,
    url_decode,
    url_encode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from dockledger.feeds import MULTILINE_ORDERS, Feed
from dockledger.functions.csv_fields import is_blank, strip_carriage_return
from dockledger.session import with_settings, num_work_units
from dockledger.sources.csv_multiline import assemble_records
from dockledger.sources.files import SharedPath
from dockledger.sources.scratch import scratch_folder
from dockledger.sources.tables import read_line_archive

MIN_BLOCK_LINES = 5_000
MAX_BLOCK_LINES = 1_000_000
BLOCK_KEY = ("source", "block")

# A restored file is a directory of numbered segments, which tasks write in parallel.
_SEGMENT_PATTERN = r"(?:\A|/)file=([^/]*)\.segments/segment=(-?[0-9]+)/[^/]+\z"
# A ViewFs link name contains the hex-encoded name of the original file.
_LINK_PATTERN = r"\Aviewfs://links-[0-9a-f]+/([0-9a-f]+)"
# Matches a restored file's directory if the name is valid on any file system and cannot be mistaken for a marker file.
_PLAIN_NAME_PATTERN = re.compile(r"file=((?!_[A-Z]+\.segments)\w[\w.-]*)\.segments")


@dataclass(frozen=True)
class CsvLines:
    """CSV lines grouped into blocks.

    ``rows`` has the columns ``source`` and ``block`` (the block key), ``line_order`` (the sort key within a
    block) and ``line``. ``file_name`` and ``block_order`` give a block's file and its position in that file;
    they are expressions so that they can be evaluated once per block rather than once per line.
    ``place`` is the zero-based index of a block's non-blank lines. It may reference ``first_order``, the
    ``line_order`` of the first such line.
    ``blocks`` holds precomputed block metadata, if available.
    If ``line_order`` numbers a block's non-blank lines from 1, the metadata can be derived from ``outline``: a
    subset of the rows that includes all blank lines, plus each block's first non-blank line and last line.
    """

    rows: DataFrame
    file_name: Column
    block_order: Column
    place: Column
    blocks: DataFrame | None = None
    outline: DataFrame | None = None


def _block_number(archive: DataFrame) -> Column:
    """Assign each archived line a block number, sizing blocks so that every task gets several."""
    lines_per_unit = archive.count() // num_work_units(archive.sparkSession)
    return floor(
        col("line_no") / min(max(lines_per_unit, MIN_BLOCK_LINES), MAX_BLOCK_LINES)
    )


def _percent_decode(text: Column) -> Column:
    return url_decode(F.replace(text, lit("+"), lit("%2B")))


def lines_from_archive(archive: DataFrame) -> CsvLines:
    """Build ``CsvLines`` from an archive table with the columns ``file_name``, ``line_no`` and ``line``."""
    rows = archive.withColumn("block", _block_number(archive))
    rows = rows.withColumnsRenamed({"file_name": "source", "line_no": "line_order"})
    line_index = (
        row_number().over(Window.partitionBy(*BLOCK_KEY).orderBy("line_order")) - 1
    )
    return CsvLines(
        rows, file_name=col("source"), block_order=col("block"), place=line_index
    )


def _with_block(scan: DataFrame, line: Column) -> DataFrame:
    source = col("_metadata.file_path")
    block = col("_metadata.file_block_start")
    return scan.select(source.alias("source"), block.alias("block"), line.alias("line"))


def load_files(
    spark: SparkSession, path: str, file_format: str, **options: str
) -> DataFrame:
    """Recursively read all files at or below ``path``.

    Spark skips hidden files such as ``_late.csv`` even when they are listed explicitly. These are read in place
    through Hadoop ViewFs links, which are defined only in this scan's options.
    """
    mount_table = f"links-{uuid.uuid4().hex}"
    links = []
    for name, target in SharedPath(spark, path).passed_over_files().items():
        link = name.encode().hex() + re.sub(
            r"[^.a-z0-9]", "", PurePosixPath(name).suffix
        )
        options[f"fs.viewfs.mounttable.{mount_table}.link./{link}"] = target
        links.append(f"viewfs://{mount_table}/{link}")
    return spark.read.load(
        [path, *links], file_format, recursiveFileLookup=True, **options
    )


def stream_text(reader: DataStreamReader, path: str) -> DataFrame:
    """Stream lines from files arriving at or below ``path``, for ``lines_from_scan``. Lines end in LF or CRLF."""
    scan = reader.text(path, lineSep="\n", recursiveFileLookup=True)
    return _with_block(scan, strip_carriage_return(col("value")))


def lines_from_scan(scan: DataFrame, path: str) -> CsvLines:
    """Number a scan's non-blank lines in read order. File names are relative to ``path``.

    ``monotonically_increasing_id`` advances only when evaluated, so numbers within a block are consecutive. The
    scan must not have been shuffled, and its input splits must be deterministic.
    """
    depth = SharedPath(scan.sparkSession, path).folder_depth()
    relative_path = _percent_decode(
        regexp_replace("source", rf"\A[^/]*(?://[^/]*)?/(?:[^/]+/){{{depth}}}", "")
    )
    restored_name = _percent_decode(
        _percent_decode(regexp_extract(relative_path, _SEGMENT_PATTERN, 1))
    )
    linked_name = when(
        col("source").rlike(_LINK_PATTERN),
        unhex(regexp_extract("source", _LINK_PATTERN, 1)).cast("string"),
    )
    return CsvLines(
        scan.withColumn(
            "line_order", when(~is_blank(col("line")), monotonically_increasing_id())
        ),
        file_name=linked_name.when(
            relative_path.rlike(_SEGMENT_PATTERN), restored_name
        ).otherwise(relative_path),
        block_order=struct(
            regexp_extract(relative_path, _SEGMENT_PATTERN, 2).try_cast("bigint"),
            "block",
        ),
        place=col("line_order") - col("first_order"),
    )


def _reading_session(spark: SparkSession) -> SparkSession:
    min_partitions_key = "spark.sql.files.minPartitionNum"
    settings = {
        # Pin the input splits. By default they depend on the core count, which changes as executors join or leave.
        min_partitions_key: spark.conf.get(min_partitions_key, None)
        or str(spark.sparkContext.defaultParallelism),
        # Write accepted and quarantined records concurrently to avoid sorting all records by output partition.
        "spark.sql.maxConcurrentOutputFileWriters": "4",
    }
    return with_settings(spark, settings)


def lines_from_files(
    spark: SparkSession, path: str, multiline: bool = False
) -> CsvLines:
    """Read the lines of a CSV file or a directory of CSV files.

    Lines end in LF or CRLF. ``multiline`` also allows line breaks in quoted values, at the cost of one shuffle.
    """
    scan = load_files(_reading_session(spark), path, "text", lineSep="\n")
    lines = lines_from_scan(
        _with_block(scan, strip_carriage_return(col("value"))), path
    )
    if not multiline:
        return lines
    records, outline = assemble_records(_with_block(scan, col("value")))
    return replace(lines, rows=records, outline=outline)


def _write_lines(
    archive: DataFrame, output_dir: str, partition_columns: list[str], line_sep: str
) -> None:
    """Write one text file per partition. ``partition_columns`` includes ``file``, the URL-encoded file name."""
    encoded_name = F.replace(url_encode("file_name"), lit("+"), lit("%20"))
    (
        archive.withColumn("file", concat(encoded_name, lit(".segments")))
        .repartition(*partition_columns)
        .sortWithinPartitions(*partition_columns, "line_no")
        .select(*partition_columns, "line")
        .write.partitionBy(*partition_columns)
        .text(output_dir, lineSep=line_sep)
    )


def restore_files(archive: DataFrame, output_dir: str, *partition_columns: str) -> None:
    """Restore an archive of single-line records to files in a new directory that ``lines_from_files`` can read.

    ``partition_columns`` are additional columns to partition the output by. They must be constant within a file.
    """
    segmented = archive.withColumn("segment", _block_number(archive))
    _write_lines(segmented, output_dir, [*partition_columns, "file", "segment"], "\r\n")


def restore_whole_files(archive: DataFrame, output_dir: str) -> None:
    """Restore an archive to exact copies of the source files, with their original names, in a new directory.

    A file supports only one writer, so each is written by a single task. A file with an unsafe name is placed in a
    directory that encodes the name.
    """
    spark = archive.sparkSession
    staging = SharedPath(spark, f"{scratch_folder(spark, 'staging')}/files")
    root = SharedPath(spark, output_dir)
    _write_lines(archive, str(staging), ["file"], "\n")
    root.make_folder()
    for name in staging.names():
        if name_match := _PLAIN_NAME_PATTERN.fullmatch(name):
            [part_file] = (staging / name).names()
            (staging / name / part_file).move_to(root / name_match[1])
        else:
            (root / name).make_folder()
            (staging / name).move_to(root / name / "segment=0")


def restore_exports(spark: SparkSession, data_dir: str, feed: Feed) -> str:
    """Restore a feed's archived CSV exports to a scratch directory and return its path."""
    output_dir = f"{scratch_folder(spark, 'exports')}/{feed.name}"
    restore_files(read_line_archive(spark, data_dir, feed), output_dir)
    return output_dir


def restore_multiline_exports(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived multiline order exports to a scratch directory and return its path."""
    output_dir = f"{scratch_folder(spark, 'exports')}/{MULTILINE_ORDERS.name}"
    restore_whole_files(
        read_line_archive(spark, data_dir, MULTILINE_ORDERS), output_dir
    )
    return output_dir
