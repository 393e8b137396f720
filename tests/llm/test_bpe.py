"""Tests for BPE encoding and decoding, using the `tokenizers` package as the reference."""

import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sparkspread.llm import bpe, queries
from sparkspread.llm.merge_queue import Merges, merge_pieces
from sparkspread.runtime import create_small_dataframe
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_prose,
    make_texts_df,
    with_conflicting_columns,
    write_corpus,
)

FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "'s",
    "'LL",
    "ΟΔΟΣ",
    "İ",
    "e\u0301",
    "\x1c",
    "\x85",
    " ",
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_FILE)))


def _assert_same_tokens(texts, vocabulary, tokenizer):
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    encoded = bpe.encode(pa.array(texts), vocabulary)
    assert encoded.to_pylist() == expected
    assert bpe.decode(
        encoded, vocabulary.strings
    ).to_pylist() == tokenizer.decode_batch(expected, False)


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text() | st.text("aab!1é") | st.sampled_from(FRAGMENTS)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_tokens_match_reference_for_arbitrary_text(vocabulary, tokenizer, texts):
    _assert_same_tokens(texts, vocabulary, tokenizer)


def test_tokens_match_reference_for_low_code_points_and_long_runs(
    vocabulary, tokenizer
):
    texts = [
        f"a{chr(code_point)}b {chr(code_point) * 3}." for code_point in range(0x2100)
    ]
    _assert_same_tokens(
        [*texts, "a" * 50_001, "ha" * 9_999, "!" * 777], vocabulary, tokenizer
    )


def test_merge_skips_stale_entries_and_respects_piece_boundaries():
    merges = Merges.of([(1, 2, 5), (0, 1, 6), (0, 5, 7), (0, 0, 8)])
    merged = merge_pieces(
        np.array([0, 1, 2, 0, 0, 0, 1]), np.array([0, 3, 3, 6, 7]), merges
    )
    assert merged.to_pylist() == [[7], [], [8, 0], [1]]


def test_token_digests_handle_edge_case_and_duplicate_documents(
    spark, tmp_path, tokenizer
):
    documents = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(random.Random(1), 99)]),
        (3, "one"),
        (None, "It's 2024"),
    ]
    expected = []
    for doc_id, text in documents:
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        digest_inputs = (
            " ".join(map(str, token_ids)),
            tokenizer.decode(token_ids, skip_special_tokens=False),
        )
        expected.append(
            (
                doc_id,
                len(token_ids),
                *(hashlib.sha256(text.encode()).hexdigest() for text in digest_inputs),
            )
        )
    assert_rows_equal(
        queries.token_digests(spark, write_corpus(tmp_path, documents=documents)),
        expected,
    )


def test_overwrites_conflicting_columns_and_skips_unknown_token_ids(spark, vocabulary):
    encoded_df = bpe.encode_texts(
        with_conflicting_columns(make_texts_df(spark, ["A b"]), "token_ids", "decoded"),
        vocabulary,
    )
    assert_rows_equal(
        bpe.decode_tokens(encoded_df, vocabulary),
        [(0, "A b", [320, 321], "a</w> b</w>")],
    )
    invalid_ids_df = create_small_dataframe(
        spark, [(None,), ([-1, 320, None, 10**6, 321],)], "token_ids array<int>"
    )
    assert_rows_equal(
        bpe.decode_tokens(invalid_ids_df, vocabulary).select("decoded"),
        [("",), ("a</w> b</w>",)],
    )


def test_rejects_unsupported_vocabulary_type():
    with pytest.raises(ValueError, match="end-of-word"):
        bpe.load_vocabulary(str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
