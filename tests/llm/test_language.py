"""Tests for language identification, using held-out texts in synthetic languages."""

import random

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    collect_sorted_by_id,
    conflicting_columns_preserved,
    documents,
    generate_words,
    table,
    with_conflicting_columns,
)
from tonewatch.llm import language

EXAMPLES_SCHEMA = "lang string, text string"
ALPHABETS = [*(["abcdefghiklmnoprstu"] * 9), "абвгдежзиклмно", "日本語文字言葉山川"]
SYLLABLES = {
    f"l{i:02}": " ".join(
        "".join(random.Random(20 * i + j).sample(letters, 2)) for j in range(14)
    )
    for i, letters in enumerate(ALPHABETS)
}


def sample(lang: str, rng: random.Random, n_words: int = 30) -> str:
    return " ".join(generate_words(rng, n_words, SYLLABLES[lang]))


@pytest.fixture(scope="module")
def examples(spark):
    """Training texts that mix in a few words of the first language, like English on web pages."""
    rng = random.Random(11)
    rows = [
        (lang, f"{sample(lang, rng, 200)} {sample('l00', rng, 10)}")
        for lang in [*SYLLABLES] * 30
    ]
    return table(
        spark,
        EXAMPLES_SCHEMA,
        [*rows, rows[0], (None, "no label"), ("l00", None), ("l01", "")],
    )


@pytest.fixture(scope="module")
def filters(examples):
    return language.fit_language_filters(examples)


def test_identifies_language_of_held_out_texts(spark, filters):
    rng, langs = random.Random(12), [*SYLLABLES] * 20
    texts = [sample(lang, rng).upper() + " 12, $$$!" for lang in langs]
    docs = with_conflicting_columns(
        documents(spark, [*texts, texts[0], sample("l03", rng, 100_000)]), "score"
    )
    rows = collect_sorted_by_id(language.identify_languages(docs, filters))
    assert [row.lang_pred for row in rows] == [*langs, "l00", "l03"]
    assert all(0.7 < row.score <= 1 for row in rows)
    assert conflicting_columns_preserved(rows)


def test_texts_without_letters_are_undetermined_and_ties_resolve_to_largest_language(
    filters,
):
    predictions, scores = filters.predict(pa.array([None, "", " \n", "12 ² €🙂", "ω"]))
    assert predictions.to_pylist() == [language.UNDETERMINED] * 4 + [
        filters.languages[0]
    ]
    assert scores.tolist() == [0] * 5


def test_scores_are_corrected_for_filter_false_positive_rate(examples):
    undersized_filters = language.fit_language_filters(examples, cell_bits=12)
    assert undersized_filters.false_positive_rates.max() > 0.3
    rng = random.Random(13)
    unknown_text = "".join(rng.choices("jqvwxyzαβγδεζηθ", k=20_000))
    predictions, scores = undersized_filters.predict(
        pa.array([unknown_text, *(sample(lang, rng) for lang in SYLLABLES)])
    )
    assert scores[0] < 0.1
    assert predictions.to_pylist()[1:] == list(SYLLABLES)


def test_empty_tables(spark, filters):
    assert language.identify_languages(documents(spark, []), filters).collect() == []
    untrained_filters = language.fit_language_filters(table(spark, EXAMPLES_SCHEMA, []))
    row = language.identify_languages(
        documents(spark, ["words"]), untrained_filters
    ).first()
    assert (row.lang_pred, row.score) == (language.UNDETERMINED, 0)
