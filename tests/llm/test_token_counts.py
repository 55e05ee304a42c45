from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dockledger.llm import queries, subwords
from dockledger.llm.arrays import ByteStrings
from dockledger.llm.recipe import PIECE_TOKENIZER, WORD_TOKENIZER, tokenizer_path
from dockledger.llm.subwords import TextEncoder, TokenizerFile
from dockledger.llm.token_counts import count_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    corpus,
    read_stored_rows,
    normalize_rows,
)
from tests.support import to_multiset, collect_row_multiset

TOKENIZERS = (PIECE_TOKENIZER, WORD_TOKENIZER, "byte_bpe_50k.json")
FRAGMENTS = sorted(
    {part for text in EDGE_CASE_TEXTS[1:] for part in (*text, *text.split(" "))}
    | set("'s_-=>*/\"\v\f")
)


@cache
def library_encoder(name):
    if Path(name).suffix == ".model":
        return SentencePieceProcessor(model_file=tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZERS)
def test_pretokenized_encoding_matches_full_text_encoding(spark, monkeypatch, name):
    monkeypatch.setattr(subwords, "_CACHED_WORDS", 50)
    encoder = TextEncoder(TokenizerFile.read(spark, tokenizer_path(name)).load())

    @settings(max_examples=400, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join),
            min_size=1,
            max_size=8,
        )
    )
    def check(texts):
        ids, offsets = encoder.encode(ByteStrings.from_arrow(pa.array(texts)), 7)
        expected = [library_encoder(name)(text) + [7] for text in texts]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    check()


@pytest.mark.parametrize(
    ("name", "common_words"),
    [(PIECE_TOKENIZER, 0), (PIECE_TOKENIZER, 50), (WORD_TOKENIZER, 10**6)],
)
def test_counts_match_reference_tokenizer_regardless_of_join_split(
    spark, name, common_words
):
    rows = make_edge_case_rows()
    expected = [
        (doc_id, len(text.encode()), len(library_encoder(name)(text)))
        for doc_id, text in normalize_rows(rows)
    ]
    assert collect_row_multiset(
        count_tokens(corpus(spark, rows), tokenizer_path(name), common_words)
    ) == to_multiset(expected)


def test_handles_null_text_and_empty_corpus(spark):
    path = tokenizer_path(PIECE_TOKENIZER)
    assert collect_row_multiset(
        count_tokens(corpus(spark, [(1, None)]), path)
    ) == to_multiset([(1, 0, 0)])
    assert count_tokens(corpus(spark, []), path).count() == 0


def test_report_flags_documents_over_token_limit(spark, small_dir):
    encode = library_encoder(PIECE_TOKENIZER)
    counts = [
        (doc_id, len(text.encode()), len(encode(text)))
        for doc_id, text in read_stored_rows(small_dir)
    ]
    assert collect_row_multiset(queries.token_counts(spark, small_dir)) == to_multiset(
        (*row, row[2] > 4096) for row in counts
    )
