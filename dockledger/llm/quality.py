"""Document quality scoring with a conditional random field that labels each line as good or bad.

Labels are only available per document, so each line inherits its document's label during training. Each training
sequence concatenates two documents so that the model sees quality transitions within a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    struct,
    xxhash64,
)

from dockledger.llm.arrays import (
    list_values_and_offsets,
    segment_sums,
    iter_text_chunks,
)
from dockledger.llm.corpus import (
    DOCUMENT_KEY,
    DOCUMENT_SCHEMA,
    documents,
    materialize_for_join,
)
from dockledger.llm.line_crf import LineCrf
from dockledger.llm.line_features import FEATURES, line_features, split_lines
from dockledger.sources.scratch import materialize

TRAINING_DOCUMENTS = 8_000
TRAINING_LINES = 100_000
THRESHOLD = 0.5
_CHUNK_BYTES = 1 << 19


def _extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk, texts in iter_text_chunks(batches, _CHUNK_BYTES):
        lines = split_lines(texts)
        features = pa.ListArray.from_arrays(
            lines.bounds * len(FEATURES), line_features(lines).ravel()
        )
        yield chunk.drop_columns("text").append_column("features", features)


def _training_sample(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_lines: int
) -> pa.Table:
    """Sample whole labelled documents by id hash and return their line features."""
    sample_order = [xxhash64("doc_id"), "doc_id"]
    label = F.min("quality").cast("int").alias("label")
    doc_labels = labels.where(col("quality").isin(0, 1)).groupBy("doc_id").agg(label)
    sampled_labels = (
        doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*sample_order)
        .limit(max_documents)
    )
    labelled_docs = docs.join(materialize_for_join(sampled_labels), "doc_id")
    features = materialize(
        labelled_docs.mapInArrow(
            _extract_features, f"{DOCUMENT_SCHEMA}, label int, features array<float>"
        )
    )
    sizes = (
        features.groupBy("doc_id")
        .agg(F.min(struct("variant", F.size("features"))))
        .orderBy(*sample_order)
    )
    selected_keys = []
    remaining_capacity = max_lines * len(FEATURES)
    for doc_id, (variant, size) in sizes.limit(max_documents).collect():
        if size <= remaining_capacity:
            selected_keys.append({"doc_id": doc_id, "variant": variant})
            remaining_capacity -= size
    keys_table = pa.Table.from_pylist(
        selected_keys, pa.schema({"doc_id": pa.int64(), "variant": pa.int32()})
    )
    sample = features.join(
        broadcast(docs.sparkSession.createDataFrame(keys_table)), DOCUMENT_KEY
    )
    return (
        sample.dropDuplicates(["doc_id"])
        .withColumn("draw", sample_order[0])
        .toArrow()
        .sort_by("draw")
    )


def fit_quality_model(
    df: DataFrame,
    labels: DataFrame,
    max_documents: int = TRAINING_DOCUMENTS,
    max_lines: int = TRAINING_LINES,
) -> LineCrf:
    """Train on ``labels`` (``doc_id``, ``quality`` 0 or 1), using at most ``max_documents`` and ``max_lines`` in total.

    Null labels and labels with no matching document are ignored, and conflicting labels resolve to 0. Training
    examples are deduplicated by id. A model trained on no examples scores everything 0.5.
    """
    sample = _training_sample(documents(df), labels, max_documents, max_lines)
    values, offsets = list_values_and_offsets(sample["features"])
    bounds = offsets // len(FEATURES)
    line_labels = np.repeat(sample["label"].to_numpy(), np.diff(bounds))
    return LineCrf.fit(
        values.reshape(-1, len(FEATURES)),
        line_labels,
        np.union1d(bounds[::2], bounds[-1:]),
    )


def predict_quality(text: Column | str, model: LineCrf) -> Column:
    """Return a struct of ``line_scores`` (probability each line is good) and ``score`` (their length-weighted mean)."""

    @arrow_udf("score double, line_scores array<double>")
    def score_texts(texts: pa.Array) -> pa.Array:
        predictions = []
        for _, chunk in iter_text_chunks(
            [pa.record_batch({"text": texts})], _CHUNK_BYTES
        ):
            lines = split_lines(chunk)
            line_scores = model.marginals(line_features(lines), lines.bounds)
            lengths = lines.strings.lengths
            scores = segment_sums(
                line_scores * lengths, lines.bounds, float
            ) / segment_sums(lengths, lines.bounds)
            fields = [
                pa.array(scores.round(12)),
                pa.ListArray.from_arrays(lines.bounds, line_scores),
            ]
            predictions.append(
                pa.StructArray.from_arrays(fields, ["score", "line_scores"])
            )
        return pa.concat_arrays(predictions)

    return score_texts(coalesce(text, lit("")))


def quality_scores(df: DataFrame, model: LineCrf) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``line_scores`` for each row. Scores depend only on the text.

    Null or empty text counts as one blank line. Duplicate rows are each scored, and rows with a null id are dropped.
    """
    return (
        documents(df)
        .select("doc_id", predict_quality("text", model).alias("verdict"))
        .select("doc_id", "verdict.*")
    )


def drop_low_quality(
    df: DataFrame, model: LineCrf, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows with a non-null id and a score of at least ``threshold``, preserving all columns."""
    return df.where(
        col("doc_id").isNotNull()
        & (predict_quality("text", model)["score"] >= threshold)
    )
