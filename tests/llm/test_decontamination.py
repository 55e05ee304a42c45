import hashlib
from collections import defaultdict

from dockledger.llm import queries
from dockledger.llm.decontamination import benchmark_overlap, drop_contaminated
from dockledger.llm.phrase_index import PhraseIndex
from tests.llm.corpora import (
    make_edge_case_rows,
    corpus,
    tokenize_lowercase,
    prose,
    read_stored_rows,
    normalize_rows,
)
from tests.support import to_multiset, collect_row_multiset

WORD_PATTERN = "[0-9a-z\x80-\U0010ffff]+"


def compute_expected_contamination(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize_lowercase(text, WORD_PATTERN)
        for start in range(max(1, len(words) - 12) if words else 0):
            ngram_index[tuple(words[start : start + 13])].add(item_id)
    for doc_id, text in normalize_rows(rows):
        words = tokenize_lowercase(text, WORD_PATTERN)
        hit_positions = set()
        matched_ids = set()
        for n in set(map(len, ngram_index)):
            for start in range(len(words) - n + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + n])):
                    hit_positions.update(range(start, start + n))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(words), len(hit_positions), tuple(
            sorted(map(str, matched_ids))
        ), bool(hit_positions) and 20 * len(hit_positions) >= len(words)


def benchmark(spark, items):
    return corpus(spark, items).withColumnRenamed("doc_id", "item_id")


def test_overlap_matches_brute_force_ngram_search(spark):
    long_item = prose(50, 30)
    ngram_item = prose(51, 13)
    items = [
        (9, long_item),
        (10, long_item),
        (10, long_item),
        (11, ngram_item),
        (12, "Two, words"),
        (13, "ONE"),
    ]
    items += [
        (14, "la " * 13),
        (15, None),
        (16, "?!"),
        (None, "no id here"),
        (17, prose(2, 20)),
        (18, "one unknown"),
    ]
    items += [(19, "École nÖrd")]
    rows = [
        (1, f"{prose(60, 20)} {long_item.replace(' ', ' - ')} {prose(61, 5)}"),
        (2, " ".join(long_item.split()[:12])),
        (3, f"{ngram_item} {prose(62, 247)}"),
        (4, f"{ngram_item} {prose(62, 248)}"),
        (5, "La " * 500),
        (6, "there is NO ID HERE"),
        (7, " ".join(reversed(ngram_item.split()))),
        (8, "ÉCOLE NÖRD"),
        (9, "école nörd"),
        *make_edge_case_rows(),
    ]
    overlap = benchmark_overlap(
        PhraseIndex.build(corpus(spark, rows)), benchmark(spark, items)
    ).collect()
    assert to_multiset(
        (r.doc_id, r.n_words, r.n_hit, tuple(r["items"]), r.contaminated)
        for r in overlap
    ) == to_multiset(compute_expected_contamination(rows, items))
    assert {row.doc_id for row in overlap if row.contaminated} == {
        1,
        3,
        5,
        6,
        8,
        1004,
        1005,
        -5,
    }


def test_slop_allows_proximity_matches(spark, tmp_path):
    rows = [
        (1, "x red fox jumps"),
        (2, "red old fox jumps"),
        (3, "red fox a b c d jumps"),
        (4, "red red jumps jumps"),
    ]
    PhraseIndex.build(corpus(spark, rows), str(tmp_path / "index"))
    index = PhraseIndex.open(spark, str(tmp_path / "index"))
    phrases = spark.sql("SELECT 1 AS phrase_id, array('red', 'fox', 'jumps') AS words")
    assert collect_row_multiset(index.find(phrases), "doc_id", "start") == to_multiset(
        [(1, 1)]
    )
    assert collect_row_multiset(index.find(phrases, slop=1), "doc_id") == to_multiset(
        [(1,), (2,)]
    )


def test_empty_benchmark_drops_no_documents(spark):
    docs = corpus(spark, [(1, "one"), (2, None)])
    assert collect_row_multiset(
        drop_contaminated(docs, benchmark(spark, []))
    ) == collect_row_multiset(docs)


def test_contamination_report_hashes_matched_item_ids(spark, medium_dir):
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, n_hit, item_ids, contaminated in compute_expected_contamination(
            read_stored_rows(medium_dir), read_stored_rows(medium_dir, "benchmark")
        )
    ]
    assert collect_row_multiset(
        queries.benchmark_contamination(spark, medium_dir)
    ) == to_multiset(expected)
