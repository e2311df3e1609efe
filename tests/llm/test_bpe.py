"""Tests for BPE encoding and decoding, with the ``tokenizers`` library as the reference."""

import os
import random
import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    conflicting_columns_preserved,
    documents,
    table,
    with_conflicting_columns,
)
from tonewatch.llm import bpe

TEXT_FRAGMENTS = [
    *(
        "'",
        "s",
        "t",
        "re",
        "ll",
        "'d",
        "a",
        "aaa",
        "The",
        "é",
        "漢",
        "1",
        "²",
        "!",
        "🙂",
        "\u0301",
    ),
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\x1c",
        "\x85",
        "\u00a0",
        "\u3000",
        "<|endoftext|>",
        "<|endof",
        "text|>",
    ),
]
TRICKY_TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ[bpe.TOKENIZER_DIR_ENV_VAR], name)


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.BytePairTokenizer.from_file()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file(bpe.DEFAULT_FILE))


def reference_token_ids(reference_tokenizer, texts):
    return [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(TRICKY_TEXTS | st.text(max_size=20), min_size=1, max_size=6))
def test_batch_encoding_matches_reference(tokenizer, library, texts):
    id_lists = tokenizer.encode(pa.array(texts))
    assert id_lists.to_pylist() == reference_token_ids(library, texts)
    assert tokenizer.decode(id_lists).to_pylist() == texts


def test_encoding_matches_reference_across_unicode_range(tokenizer, library):
    code_points = (
        cp for cp in range(0, sys.maxunicode, 23) if not 0xD800 <= cp < 0xE000
    )
    texts = ["".join(f"e{chr(cp)}'s1{chr(cp)}" for cp in code_points)]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        library, texts
    )


def test_very_long_words_are_merged_without_splitting(tokenizer, library):
    letters = "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=200_000))
    texts = [letters, "a" * 100_001, "=" * 50_003, " " * 30_000 + "x", "ab" * 40_000]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        library, texts
    )


def test_special_token_does_not_span_text_boundary(tokenizer, library):
    texts = ["a<|endof", "text|>b", "<|endoftext|>"]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        library, texts
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_200, 50_300), max_size=10))
def test_decoding_arbitrary_ids_matches_reference(tokenizer, library, ids):
    decoded = tokenizer.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_edge_case_and_duplicate_rows_round_trip(spark, tokenizer, library):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", "many words " * 400_000]
    docs = with_conflicting_columns(documents(spark, texts), "token_ids", "decoded")
    rows = collect_sorted_by_id(
        bpe.decode_tokens(bpe.encode_texts(docs, tokenizer), tokenizer)
    )
    assert [row.token_ids for row in rows[:-1]] == reference_token_ids(
        library, texts[:-1]
    )
    assert [row.decoded for row in rows] == [text or "" for text in texts]
    assert conflicting_columns_preserved(rows)


def test_decoding_skips_null_and_unknown_ids(spark, tokenizer):
    df = table(
        spark,
        "doc_id int, token_ids array<bigint>",
        enumerate([None, [], [None, -1, 64, 2**40]]),
    )
    assert [
        row.decoded for row in collect_sorted_by_id(bpe.decode_tokens(df, tokenizer))
    ] == ["", "", "a"]


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert bpe.encode_and_decode(documents(spark, []), tokenizer).collect() == []


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BytePairTokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    with pytest.raises(ValueError, match="later merge"):
        bpe.BytePairTokenizer({b"a": 0}, [(b"ab", b"c"), (b"a", b"b")], {})
