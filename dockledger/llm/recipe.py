"""Production settings shared by the reports and the corpus pipeline."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from dockledger.llm.line_crf import LineCrf
from dockledger.llm.mixing import MixPlan, plan_mix
from dockledger.llm.quality import fit_quality_model
from dockledger.llm.token_files import read_token_files, write_token_files
from dockledger.sources.scratch import scratch_folder

PIECE_TOKENIZER = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
# Spark sends Python batches of up to 64 MB, and both sides hold several copies. Tasks use smaller chunks anyway.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(12 << 20)}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file. The directory defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document belongs to the given fold, based only on a hash of its id."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def label_is_held_out() -> Column:
    """Return whether a document's label is held out of training to evaluate the quality model."""
    return in_fold(1, 3)


def quality_model(docs: DataFrame, data_dir: str) -> LineCrf:
    """Train the quality model on ``docs`` using the labels in ``data_dir``, excluding held-out labels."""
    return fit_quality_model(
        docs,
        read_table(docs.sparkSession, data_dir, "labels").where(~label_is_held_out()),
    )


def training_mix(docs: DataFrame) -> MixPlan:
    """Plan a training mix of 1.5 times the corpus word count, including each document at most twice."""
    return plan_mix(docs, SOURCE_WEIGHTS, [MIX_BUDGET], MAX_EPOCHS)


def publish_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files to a new directory (scratch space by default) and read back the document metadata."""
    path = output_dir or f"{scratch_folder(docs.sparkSession, 'tokens')}/files"
    write_token_files(
        docs, path, tokenizer_path(WORD_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT
    )
    return read_token_files(docs.sparkSession, path, with_ids=False)
