import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from dockledger.llm import queries
from dockledger.llm.range_coder import CorruptBlock, decode_block, encode_block
from dockledger.llm.recipe import WORD_TOKENIZER, tokenizer_path
from dockledger.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import (
    make_edge_case_rows,
    corpus,
    prose,
    read_stored_rows,
    normalize_rows,
)
from tests.support import to_multiset, collect_row_multiset

RNG = np.random.default_rng(0)
BLOCKS = {
    "empty": np.zeros(0, int),
    "single": np.array([70_000]),
    "constant": np.full(30_000, 9),
    "uniform": RNG.integers(200_000, size=100_001),
    "skewed": RNG.zipf(1.3, 1_100_003) % 50_000,
    **{f"{size} ids": RNG.integers(5, size=size) for size in (2, 255, 256, 513)},
}


def compute_expected_token_rows(rows):
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    offset = 0
    for doc_id, text in sorted(normalize_rows(rows)):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        packed = np.array(ids, "<u4").tobytes()
        yield doc_id, offset, len(ids), zlib.crc32(packed), packed
        offset += len(ids)


@pytest.mark.parametrize("name", BLOCKS)
def test_block_encoding_round_trips(name):
    assert np.array_equal(decode_block(encode_block(BLOCKS[name])), BLOCKS[name])


def test_each_context_order_improves_compression():
    def bits_per_id(ids):
        return 8 * len(encode_block(ids)) / len(ids)

    rng = np.random.default_rng(1)
    assert bits_per_id(rng.choice(4, 200_000, p=[0.5, 0.25, 0.125, 0.125])) < 1.75 + 0.2
    assert bits_per_id(np.arange(200_000) % 500) < 1
    # Each ID is nearly independent of the previous ID alone, but fully determined by the previous two.
    order2_ids = [0, 1]
    while len(order2_ids) < 200_000:
        order2_ids.append((order2_ids[-1] + 3 * order2_ids[-2]) % 59)
    assert bits_per_id(np.array(order2_ids)) < 1


def test_decode_rejects_corrupted_blocks():
    block = encode_block(np.arange(300) % 7)
    bit_flipped = (
        block[:i] + bytes([block[i] ^ 4]) + block[i + 1 :] for i in range(len(block))
    )
    for corrupted in (b"", block[:-1], *bit_flipped):
        with pytest.raises(CorruptBlock):
            decode_block(corrupted)


def test_token_files_match_reference_tokenizer_in_document_order(spark, tmp_path):
    rows = [(n, prose(n, 40)) for n in range(100, 0, -1)] + make_edge_case_rows()
    path = str(tmp_path / "tokens")
    write_token_files(
        corpus(spark, rows), path, tokenizer_path(WORD_TOKENIZER), 1, block_bytes=1000
    )
    assert collect_row_multiset(read_token_files(spark, path)) == to_multiset(
        compute_expected_token_rows(rows)
    )


def test_empty_corpus_round_trips(spark, tmp_path):
    write_token_files(
        corpus(spark, []), str(tmp_path / "tokens"), tokenizer_path(WORD_TOKENIZER), 1
    )
    assert read_token_files(spark, str(tmp_path / "tokens")).count() == 0


def test_report_includes_checksum_per_document(spark, small_dir):
    expected = [
        row[:-1] for row in compute_expected_token_rows(read_stored_rows(small_dir))
    ]
    assert collect_row_multiset(queries.token_files(spark, small_dir)) == to_multiset(
        expected
    )
