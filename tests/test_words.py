"""Tests for stop word removal and word clouds, using synthetic text."""

import math
import random
from collections import Counter

from tests.builders import STOP_WORDS, create_df, collect_sorted, values
from tests.comparison import run_sql
from tests.odd_rows import random_edge_case_text
from tonewatch.operators.stop_words import StopWords
from tonewatch.operators.words import (
    WORD_CLOUD_SIZE,
    PHRASE_THRESHOLD,
    word_cloud_term_weights,
)
from tonewatch.plans import corpus, corpus_sql


def test_join_based_stop_word_removal_matches_inline(spark, stop_words):
    rng = random.Random(3)
    texts = [
        "The cat is NOT a cat, don't ask",
        "the",
        None,
        *(random_edge_case_text(rng) for _ in range(200)),
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, raw string")
    join_stop_words = StopWords(
        create_df(spark, "stop_words", STOP_WORDS), max_inline=2
    )
    inline_rows, joined_rows = (
        collect_sorted(remover.prepare(df, "raw"), "n")
        for remover in (stop_words, join_stop_words)
    )
    assert [row["text"] for row in inline_rows[:3]] == ["cat cat dont ask", "", None]
    assert joined_rows == inline_rows


def test_phrases_replace_their_unigrams_and_plurals_are_normalized(spark):
    texts = ["ice cream"] * 19 + ["ice creams", "ice the cream"]
    texts += ["cat 42 cats", "bos", "boss", "news"]
    df = spark.createDataFrame(
        [("c", text) for text in texts], ["corpus", "clean_comment"]
    )
    terms_df = word_cloud_term_weights(df, create_df(spark, "stop_words", STOP_WORDS))
    assert values(terms_df, "term", "n_occurrences", "weight", "is_phrase") == [
        *((word, 1, 0.05, False) for word in ("bos", "boss")),
        ("cat", 2, 0.1, False),
        *((word, 1, 0.05, False) for word in ("cream", "ice")),
        ("ice cream", 20, 1.0, True),
        ("news", 1, 0.05, False),
    ]


def test_word_cloud_counts_match_reference_implementation(spark, data_dir):
    stop_words = run_sql(
        "SELECT replace(word, '''', '') AS word FROM stop_words", data_dir
    )["word"]
    cleaned_rows = run_sql(corpus_sql.CLEAN_TEXTS, data_dir).to_pylist()
    actual_rows = collect_sorted(corpus.word_cloud_phrases(spark, data_dir))
    for name in ("toxicity", "sentiment"):
        texts = [
            row["clean_comment"].split()
            for row in cleaned_rows
            if row["corpus"] == name
        ]
        counts = {
            row["term"]: row["n_occurrences"]
            for row in actual_rows
            if row["corpus"] == name
        }
        assert counts == reference_word_cloud(texts, set(stop_words.to_pylist()))


def reference_word_cloud(
    texts: list[list[str]], stop_words: set[str]
) -> dict[str, int]:
    vocabulary = {
        word for text in texts for word in text if not word.isdigit()
    } - stop_words
    normalized = {word: word for word in vocabulary}
    normalized |= {
        f"{w}s": w for w in vocabulary if f"{w}s" in vocabulary and not w.endswith("s")
    }
    texts = [[normalized.get(word) for word in text] for text in texts]
    unigrams = Counter(word for text in texts for word in text if word)
    bigrams = Counter(
        pair for text in texts for pair in zip(text, text[1:]) if all(pair)
    )
    terms = unigrams.copy()
    for (first, second), n in bigrams.items():
        if first != second and is_phrase(
            n, unigrams[first], unigrams[second], unigrams.total()
        ):
            terms.update({f"{first} {second}": n, first: -n, second: -n})
    return dict(
        sorted((+terms).items(), key=lambda term: (-term[1], term[0]))[:WORD_CLOUD_SIZE]
    )


def is_phrase(n_bigram: int, n_first: int, n_second: int, total: int) -> bool:
    observed = [
        n_bigram,
        n_first - n_bigram,
        n_second - n_bigram,
        total - n_first - n_second + n_bigram,
    ]
    expected = [
        a * b / total
        for a in (n_first, total - n_first)
        for b in (n_second, total - n_second)
    ]
    g_statistic = 2 * sum(
        obs * math.log(obs / exp) for obs, exp in zip(observed, expected) if obs > 0
    )
    return n_bigram > expected[0] and g_statistic > PHRASE_THRESHOLD
