import numpy as np
import pytest
import xxhash

from dockledger.llm import queries
from dockledger.llm.bit_slices import find_close_pairs
from dockledger.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.llm.corpora import (
    make_edge_case_rows,
    corpus,
    tokenize_lowercase,
    prose,
    read_stored_rows,
    normalize_rows,
)
from tests.support import to_multiset, collect_row_multiset


def fingerprint(text):
    words = tokenize_lowercase(text)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(1, len(words) - 2) if words else 0)
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def compute_expected_simhashes(rows):
    doc_hashes = sorted(
        (doc_id, fingerprint(text)) for doc_id, text in normalize_rows(rows)
    )
    component_ids = {}
    for doc_id, root_hash in doc_hashes:
        frontier = [root_hash]
        while frontier:
            if (simhash := frontier.pop()) not in component_ids:
                component_ids[simhash] = doc_id
                frontier += [
                    other
                    for _, other in doc_hashes
                    if (other ^ simhash).bit_count() <= 2
                ]
    return [(doc_id, simhash, component_ids[simhash]) for doc_id, simhash in doc_hashes]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_bit_sliced_hamming_search_matches_popcount(radius):
    rng = np.random.default_rng(radius)
    flips = np.uint64(1) << rng.choice(
        [0, 1, 7, 8, 20, 31, 32, 45, 62, 63], (300, 5)
    ).astype(np.uint64)
    hashes = np.bitwise_or.reduce(flips, axis=1) ^ np.uint64(0x0123456789ABCDEF)
    bucket_starts = np.repeat([0, 1, 70], [1, 69, 230])
    pairs = [(i, j) for i in range(300) for j in range(bucket_starts[i], i)]
    expected = [
        (i, j) for i, j in pairs if (hashes[i] ^ hashes[j]).bit_count() <= radius
    ]
    assert sorted(zip(*find_close_pairs(hashes, bucket_starts, radius))) == expected


@pytest.mark.parametrize("bucket_size", [4096, 12])
def test_groups_match_all_pairs_comparison(spark, bucket_size):
    rows = [(n, f"{prose(9, 400)} {prose(100 + n, 1 + n % 9)}") for n in range(120)]
    rows += [(n, prose(10, 30)) for n in range(200, 300)] + make_edge_case_rows()
    groups = find_near_duplicates(
        corpus(spark, rows), bucket_size=bucket_size
    ).collect()
    assert to_multiset(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups
    ) == to_multiset(compute_expected_simhashes(rows))
    assert (
        len({row.fingerprint for row in groups})
        > len({row.component_id for row in groups}) + 20
    )


def test_dedup_keeps_exactly_one_row_per_group(spark):
    text = prose(1, 50)
    rows = [
        (3, text, "b"),
        (3, text, "a"),
        (4, f" {text}", "a"),
        (5, None, None),
        (6, "", "a"),
        (None, "x", "a"),
    ]
    docs = corpus(spark, [*rows, (7, "other", "c")], "source")
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_row_multiset(deduped_df, "doc_id", "source") == to_multiset(
        [(3, "a"), (5, None), (7, "c")]
    )


def test_report_formats_fingerprints_as_hex(spark, small_dir):
    expected = [
        (doc_id, f"{simhash:016x}", component_id)
        for doc_id, simhash, component_id in compute_expected_simhashes(
            read_stored_rows(small_dir)
        )
    ]
    assert collect_row_multiset(
        queries.simhash_groups(spark, small_dir)
    ) == to_multiset(expected)
