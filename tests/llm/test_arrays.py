"""Tests for word splitting, windowing and slicing of flat batches, against plain Python."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tonewatch.llm.arrays import TextBatch, WordWindows, WordBatch, alphabet
from tonewatch.llm.tasks import slice_batch

TEXTS = st.lists(st.none() | st.text("ab é\x00🙂", max_size=40), max_size=6)


def same_grouping(keys: list, values: list) -> bool:
    return (
        len(set(keys)) == len(set(values)) == len(set(zip(keys, values, strict=True)))
    )


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 4))
def test_windows_are_equal_iff_words_are_equal(texts, width):
    batch = pa.array(["skipped", *texts], pa.string())[1:]
    words = WordBatch(TextBatch(batch), alphabet(rb"[^ ]"))
    windows = WordWindows(words, width)

    word_lists = [re.findall("[^ ]+", text or "") for text in texts]
    expected = [
        " ".join(doc_words[start : start + width]).encode()
        for doc_words in word_lists
        for start in range(max(len(doc_words) - width + 1, bool(doc_words)))
    ]
    assert words.phrases(windows.first, windows.sizes).to_pylist() == expected
    assert same_grouping(windows.hashes().tolist(), expected)
    assert same_grouping(windows.numbers().tolist(), expected)


def test_long_word_hash_depends_on_chunk_order():
    a, b, c = "a" * 8, "b" * 8, "c" * 8
    words = WordBatch(
        TextBatch(pa.array([f"{a}{b}{c} {a}{c}{b} {b}{a}{c}"])), alphabet(rb"\w")
    )
    assert len(set(words.hashes())) == 3


def test_code_point_offsets_are_relative_to_text_start():
    texts = TextBatch(pa.array(["é🙂", "éa🙂b"]))
    assert texts.code_points_before(
        np.array([6, 6, 13]), np.array([0, 1, 1])
    ).tolist() == [2, 0, 3]


def test_slice_batch_preserves_rows_and_isolates_oversized_row():
    texts = ["short"] * 50 + ["x" * 5000] + ["short"] * 50
    chunks = [chunk.to_pylist() for chunk in slice_batch(pa.array(texts), 200)]
    assert sum(chunks, []) == texts
    assert ["x" * 5000] in chunks
