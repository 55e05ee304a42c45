"""Build training token files from raw documents: filter, deduplicate, decontaminate, mix and encode.

Each stage is materialized as Parquet before the next reads it, so losing an executor never recomputes an earlier
stage. All stages drop rows with a null id, treat null text as empty, and accept empty input. All but the last
preserve their input columns.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from dockledger.llm import recipe
from dockledger.llm.decontamination import drop_contaminated
from dockledger.llm.quality import drop_low_quality
from dockledger.llm.simhash import drop_near_duplicates
from dockledger.session import build_session
from dockledger.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the line classifier. If there are no labels, keep all documents."""
    return drop_low_quality(docs, recipe.quality_model(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the benchmark."""
    return drop_contaminated(docs, recipe.read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target size. A document sampled twice produces two identical rows."""
    return recipe.training_mix(docs).take(docs, recipe.MIX_BUDGET)


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all rows to token files and return each row's location, length and checksum, read back from the files."""
    return recipe.publish_tokens(docs, output_dir)


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("token_files", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing to ``output_dir`` (default: a scratch directory)."""
    docs = recipe.read_table(spark, sf_dir, "documents")
    *transform_stages, (_, publish) = STAGES
    for _, stage in transform_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return materialize(publish(spark, docs, sf_dir, output_dir))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into token files for training."
    )
    parser.add_argument(
        "data_dir", help="holds documents.parquet, labels.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the token files")
    args = parser.parse_args()
    manifest = run(build_session(), args.data_dir, args.output_dir)
    manifest.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
