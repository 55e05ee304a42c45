import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from dockledger.llm.token_files import read_token_files
from dockledger.sources.scratch import materialize
from tests.llm.corpora import make_edge_case_rows, corpus, prose
from tests.support import collect_row_multiset

HIGH_QUALITY_ROWS = [
    (n, f"{prose(100 + n, 40)}\n{prose(200 + n, 40)}", f"source{n % 2}")
    for n in range(40)
]
# Prose that is deliberately corrupted for the test.
LOW_QUALITY_ROWS = [
    (n, prose(100 + n, 60).upper().replace(" ", "### "), "source0")
    for n in range(40, 60)
]
COPY = (70, HIGH_QUALITY_ROWS[3][1].replace("\n", " \n"), "source1")
QUOTING = (71, f"{prose(90, 50)} {prose(91, 20)}", "source1")


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labelled_ids = [*range(30), *range(40, 55)]
    labels = pa.table(
        {"doc_id": labelled_ids, "quality": [int(n < 40) for n in labelled_ids]}
    )
    pq.write_table(labels, corpus_dir / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [prose(91, 20)]}),
        corpus_dir / "benchmark.parquet",
    )
    corpus(
        spark, [*HIGH_QUALITY_ROWS, *LOW_QUALITY_ROWS, COPY, QUOTING], "source"
    ).write.parquet(str(corpus_dir / "documents.parquet"))
    return str(corpus_dir)


def test_writes_only_clean_documents_to_token_files(spark, data_dir, tmp_path):
    report = corpus_pipeline.run(spark, data_dir, str(tmp_path / "tokens"))
    report_pdf = report.toPandas().sort_values("start")
    assert report_pdf.start.tolist() == [0, *report_pdf.n_tokens.cumsum()[:-1]]
    # With 3:1 weights, the first source hits its two-epoch cap, leaving budget for one epoch of the second.
    assert report_pdf.doc_id.tolist() == [
        n for n in range(40) for _ in range(2 - n % 2)
    ]
    tokens_df = read_token_files(spark, str(tmp_path / "tokens"))
    assert collect_row_multiset(tokens_df, "doc_id", "start") == collect_row_multiset(
        report, "doc_id", "start"
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, data_dir, name, stage
):
    docs = corpus(
        spark,
        [
            *HIGH_QUALITY_ROWS,
            *LOW_QUALITY_ROWS,
            *((*row, None) for row in make_edge_case_rows()),
        ],
        "source",
    )
    result_df = materialize(stage(spark, docs, data_dir))
    assert result_df.count() == result_df.dropna(subset="doc_id").count() > 0
    if name != "token_files":
        assert result_df.dtypes == docs.dtypes
        assert (
            collect_row_multiset(result_df).keys() <= collect_row_multiset(docs).keys()
        )
    assert stage(spark, docs.limit(0), data_dir).count() == 0
