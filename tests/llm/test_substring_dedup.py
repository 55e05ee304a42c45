import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from dockledger.llm import queries
from dockledger.llm.arrays import ByteStrings
from dockledger.llm.substring_dedup import (
    remove_duplicate_substrings,
    remove_duplicate_substrings_incremental,
)
from dockledger.llm.suffix_index import SuffixIndex, Windows
from dockledger.sources.store import Store
from tests.llm.corpora import (
    make_edge_case_rows,
    corpus,
    prose,
    read_stored_rows,
    normalize_rows,
)
from tests.support import to_multiset, collect_row_multiset


def compute_expected_substring_dedup(rows, length):
    seen, results = set(), {}
    for doc_id, text in sorted(set(normalize_rows(rows))):
        data = text.encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        spans = tuple(run.span() for run in re.finditer(b"\1+", duplicate_mask))
        results[doc_id, text] = (
            doc_id,
            len(data),
            spans,
            bytes(
                b for b, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
            ),
        )
    return [results[row] for row in normalize_rows(rows)]


def found(result_df):
    return to_multiset(
        (doc_id, size, tuple(map(tuple, spans)), bytes(deduped))
        for doc_id, size, spans, deduped in result_df.collect()
    )


def test_minimum_duplicate_length_is_100_bytes(spark):
    passage = hashlib.sha512(b"").hexdigest()[:100]
    rows = [
        (1, f"<{passage}>"),
        (2, f"({passage})"),
        (3, f"[{passage[:99]}]"),
        (4, passage[:50]),
        (5, passage[50:]),
    ]
    removed_spans = {
        doc_id: spans
        for doc_id, _, spans, _ in found(
            remove_duplicate_substrings(corpus(spark, rows))
        )
    }
    assert removed_spans == {1: (), 2: ((1, 101),), 3: (), 4: (), 5: ()}


@pytest.mark.parametrize(
    ("length", "index_suffixes"), [(100, 1 << 17), (100, 256), (40, 2048)]
)
def test_dedup_matches_brute_force_window_search(spark, length, index_suffixes):
    rng, source = random.Random(length), prose(7, 300)
    rows = [
        (n, f"{prose(100 + n, 4)} {source[:90]} {prose(500 + n % 40, 3)}")
        for n in range(300)
    ]
    for doc_id in range(300, 360):
        starts = [rng.randrange(len(source)) for _ in range(3)]
        rows.append(
            (
                doc_id,
                "".join(
                    source[start : start + rng.randint(90, 130)] for start in starts
                ),
            )
        )
    rows += [
        (400, "a" * 1500),
        (401, "ab" * 300),
        (402, "é" * 51),
        (403, "\0" * 101),
        *make_edge_case_rows(),
    ]
    assert found(
        remove_duplicate_substrings(corpus(spark, rows), length, index_suffixes)
    ) == to_multiset(compute_expected_substring_dedup(rows, length))


def test_index_levels_are_sorted_compacted_and_deduplicated():
    windows = Windows(100)
    index = SuffixIndex(windows)

    def add_document(doc_id, text):
        texts = ByteStrings.from_arrow(pa.array([text]))
        batch = windows.suffixes(texts, *windows.anchors(texts)[:2])
        batch["doc_id"] = doc_id
        return index.add(batch)[0]

    assert not any(
        len(add_document(doc_id, prose(doc_id, 200)).start) for doc_id in range(40)
    )
    size_tiers = [len(level).bit_length() for level in index.levels]
    assert size_tiers == sorted(set(size_tiers), reverse=True)
    assert all(
        level["after"].tolist() == sorted(level["after"].tolist())
        for level in index.levels
    )
    size_before = len(index)
    matches = add_document(99, prose(3, 200))
    assert (matches.start.min(), matches.end.max(), len(index)) == (
        0,
        len(prose(3, 200).encode()),
        size_before,
    )
    assert np.all(add_document(-1, prose(5, 200)).suffixes["doc_id"] == 5)


def test_incremental_dedup_matches_full_run(spark, small_dir, tmp_path):
    def process_batch(batch):
        store = Store(spark, str(tmp_path))
        with store.transaction():
            return found(
                remove_duplicate_substrings_incremental(store, corpus(spark, batch))
            )

    rows = sorted(read_stored_rows(small_dir))
    assert process_batch(rows[:70]) + process_batch([]) + process_batch(
        rows[70:140]
    ) + process_batch(rows[140:]) == to_multiset(
        compute_expected_substring_dedup(rows, 100)
    )
    with pytest.raises(ValueError, match="continue"):
        process_batch(rows[-1:])


def test_empty_corpus_returns_no_rows(spark):
    assert remove_duplicate_substrings(corpus(spark, [])).count() == 0


def test_report_includes_sha256_of_deduplicated_text(spark, small_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in compute_expected_substring_dedup(
            read_stored_rows(small_dir), 100
        )
    ]
    assert collect_row_multiset(
        queries.substring_dedup(spark, small_dir)
    ) == to_multiset(expected)
