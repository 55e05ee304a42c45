from collections import defaultdict

import numpy as np
import pytest

from dockledger.llm.line_dedup import LineIndex, drop_common_lines
from dockledger.llm.perfect_hash import PerfectHash
from tests.llm.corpora import make_edge_case_rows, corpus, prose, normalize_rows
from tests.support import to_multiset

FOOTER = "Subscribe to our newsletter for more stories"


def compute_expected_line_dedup(rows):
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in normalize_rows(rows):
        for line in text.split("\n"):
            doc_ids_by_line[line.encode().strip().lower()].add(doc_id)
    for doc_id, text in normalize_rows(rows):
        lines = text.split("\n")
        dropped = tuple(
            line_no
            for line_no, key in enumerate(
                line.encode().strip().lower() for line in lines
            )
            if len(key.decode()) >= 40
            and len(doc_ids_by_line[key]) >= 5
            and doc_id != max(doc_ids_by_line[key])
        )
        yield doc_id, len(lines), dropped, "\n".join(
            line for n, line in enumerate(lines) if n not in dropped
        )


def found(result_df):
    return to_multiset(
        (doc_id, n_lines, tuple(dropped), text)
        for doc_id, n_lines, dropped, text in result_df.collect()
    )


@pytest.mark.parametrize("size", [0, 1, 2, 5000])
def test_perfect_hash_is_minimal_and_compact(size):
    keys = np.random.default_rng(size).integers(2**64, size=(size, 2), dtype=np.uint64)
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized).slots(keys)) == list(range(size))
    assert sum(map(len, serialized)) <= 32 + size / 2


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 2), np.uint64))


@pytest.mark.parametrize("max_broadcast", [1 << 20, 0])
def test_drops_common_lines_with_and_without_broadcast(spark, max_broadcast):
    rows = [
        (n, f"{prose(n, 12)}\n{FOOTER}\n\t{FOOTER.upper()} \r\n") for n in range(60)
    ]
    rows += [
        (n, f"{'é' * 39}\n{'é' * 40}\n{'É' * 40 if n == 104 else 'é' * 41}")
        for n in range(100, 105)
    ]
    rows += [(200, FOOTER), (200, FOOTER), (201, FOOTER), *make_edge_case_rows()]
    docs = corpus(spark, rows)
    assert found(
        LineIndex.build(docs, shard_lines=8).strip(docs, max_broadcast=max_broadcast)
    ) == to_multiset(compute_expected_line_dedup(rows))


def test_fingerprints_prevent_false_positives_on_unindexed_lines(spark):
    index = LineIndex.build(corpus(spark, [(n, FOOTER) for n in range(5)]))
    new_text = "\n".join(prose(n, 15) for n in range(3000))
    assert found(
        index.strip(corpus(spark, [(9, f"{FOOTER}\n{new_text}")]))
    ) == to_multiset([(9, 3001, (0,), new_text)])


def test_handles_null_text_and_empty_corpus(spark):
    assert found(drop_common_lines(corpus(spark, [(1, None)]))) == to_multiset(
        [(1, 1, (), "")]
    )
    assert drop_common_lines(corpus(spark, [])).count() == 0
