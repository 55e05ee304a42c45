"""Read and write token files: a corpus's token ids, sorted by document id and stored as range-coded blocks.

The directory has one Parquet file per ``part`` (a range of document ids), with one row per block of whole
documents. Each row lists its document ids and lengths, so any block can be located and decoded independently.
Spark writes the files, so each is committed atomically on whichever storage system the cluster uses.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from dockledger.llm.arrays import ByteStrings, lengths_to_offsets, iter_text_chunks
from dockledger.llm.corpus import documents, materialize_for_join, text_bytes
from dockledger.llm.memory import releases_memory
from dockledger.llm.range_coder import checksum, decode_block, encode_block
from dockledger.llm.subwords import TextEncoder, TokenizerFile

PART_BYTES = 128 << 20
BLOCK_BYTES = 4 << 20
# ``offset`` is the number of tokens in the preceding blocks of the same partition.
_BLOCK_SCHEMA = "part int, offset long, n_ids long, doc_ids array<long>, lengths array<long>, coded binary"


def write_token_files(
    df: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    part_bytes: int = PART_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> None:
    """Tokenize the documents, append ``end_id`` to each, and write them to a new directory.

    Each file covers up to about ``part_bytes`` of text, and each block about ``block_bytes``. Null or empty text
    encodes to just ``end_id``. Rows sharing an id are all written, sorted by text. Rows with a null id are dropped.
    """
    docs_df = documents(df).select("doc_id", "text")
    tokenizer_file = TokenizerFile.read(df.sparkSession, tokenizer_path)

    @releases_memory
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_file.load())
        offset = 0
        for block, texts in iter_text_chunks(batches, block_bytes):
            ids, doc_offsets = encoder.encode(texts, end_id)
            block_columns = {
                "part": block["part"][:1],
                "offset": [offset],
                "n_ids": [len(ids)],
            }
            doc_columns = {
                "doc_ids": [block["doc_id"].to_numpy()],
                "lengths": [np.diff(doc_offsets)],
            }
            yield pa.record_batch(
                {**block_columns, **doc_columns, "coded": [encode_block(ids)]}
            )
            offset += len(ids)

    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        text_bytes(docs_df) // part_bytes,
    )
    sorted_df = docs_df.repartitionByRange(
        num_partitions, "doc_id"
    ).sortWithinPartitions("doc_id", "text")
    blocks_df = sorted_df.withColumn("part", spark_partition_id()).mapInArrow(
        encode_partition, _BLOCK_SCHEMA
    )
    blocks_df.write.parquet(path, compression="none")


@releases_memory
def _decode(
    batches: Iterator[pa.RecordBatch], with_ids: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_start, doc_ids, lengths, encoded_block in zip(*batch.columns):
            ids, doc_offsets = decode_block(encoded_block.as_py()), lengths_to_offsets(
                lengths.values.to_numpy()
            )
            columns = {
                "doc_id": doc_ids.values,
                "start": block_start.as_py() + doc_offsets[:-1],
                "n_tokens": lengths.values,
                "ids_crc32": [
                    checksum(ids[start:end])
                    for start, end in pairwise(doc_offsets.tolist())
                ],
            }
            if with_ids:
                columns["ids"] = (
                    ByteStrings(ids.astype("<u4").view(np.uint8), 4 * doc_offsets)
                    .to_arrow()
                    .cast(pa.binary())
                )
            yield pa.record_batch(columns)


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Return each document's ``doc_id``, global ``start`` offset, ``n_tokens``, ``ids_crc32`` and optionally ``ids``.

    Token ids are little-endian unsigned 32-bit integers. Every block is decoded regardless of ``with_ids``, and a
    checksum mismatch fails the job.
    """
    blocks_df = spark.read.schema(_BLOCK_SCHEMA).parquet(path)
    parts_df = blocks_df.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    offsets_df = parts_df.select(
        "part",
        (F.sum("n_ids").over(Window.orderBy("part")) - col("n_ids")).alias("base"),
    )
    joined_df = blocks_df.join(materialize_for_join(offsets_df), "part").withColumn(
        "start", col("base") + col("offset")
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (
        ", ids binary" if with_ids else ""
    )
    return joined_df.select("start", "doc_ids", "lengths", "coded").mapInArrow(
        partial(_decode, with_ids=with_ids), schema
    )
