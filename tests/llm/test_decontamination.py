"""Tests for detecting and removing benchmark contamination, against a brute-force reference."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    conflicting_columns_preserved,
    documents,
    table,
    with_conflicting_columns,
)
from tonewatch.llm import decontamination
from tonewatch.llm.arrays import WordBatch

BENCHMARK_SCHEMA = "item_id bigint, text string"


def split_words(text: str | None) -> list[str]:
    lowercased = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def brute_force_contamination(
    text: str | None, items: list, width: int
) -> tuple[int, int, list[str]]:
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        size = min(width, len(item_words))
        windows = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + size]) in windows:
                hit_positions.update(range(start, start + size))
                matched_ids.add("" if item_id is None else str(item_id))
    return len(words), len(hit_positions), sorted(matched_ids)


@pytest.mark.parametrize("max_broadcast_bytes", [2**20, 100])
def test_broadcast_and_join_strategies_match_brute_force(spark, max_broadcast_bytes):
    rng = random.Random(1)

    def random_text(n: int) -> str:
        return "".join(
            rng.choice("aAbcéÉ7") + rng.choice([" ", ", ", "\n", "_"]) for _ in range(n)
        )

    items = [(i * 5, random_text(n)) for i, n in enumerate([2, 3, 4, 9, 12, 20, 30])]
    items += [
        items[3],
        (15, random_text(6)),
        (99, items[4][1]),
        (None, random_text(7)),
        (7, None),
        (8, "?!"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng.randint(1, 40)) for _ in range(80)),
        random_text(20_000),
    ]
    texts += [items[5][1]] * 2
    docs = with_conflicting_columns(documents(spark, texts), "n_hit", "item_ids")
    marked_df = decontamination.mark_contamination(
        docs, table(spark, BENCHMARK_SCHEMA, items), 4, max_broadcast_bytes
    )
    rows = collect_sorted_by_id(marked_df)

    assert [(r.n_words, r.n_hit, r.item_ids) for r in rows] == [
        brute_force_contamination(t, items, 4) for t in texts
    ]
    assert all(row.contaminated == (row.n_hit > 0) for row in rows)
    for row in rows:
        doc_words = split_words(row.text)
        for span in row.hit_spans:
            assert (
                split_words(row.text[span.start : span.end])
                == doc_words[span.first_word : span.end_word]
            )
    assert conflicting_columns_preserved(rows)


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        WordBatch, "hashes", lambda words: np.zeros(len(words.starts), np.uint64)
    )
    items = pa.table({"item_id": ["1", "2"], "text": ["red fox", "old owl"]})
    _, _, matched_ids = decontamination.WindowIndex(items, 2).find(
        pa.array(["red owl", "an old owl", "red", "fox"])
    )
    assert matched_ids.to_pylist() == [[], ["2"], [], []]


def test_saturated_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BYTES", 8)
    rng = random.Random(2)
    texts = [" ".join(rng.choices("abcdefgh", k=30)) for _ in range(40)]
    benchmark = table(spark, BENCHMARK_SCHEMA, list(enumerate(texts[:10])))
    docs = with_conflicting_columns(
        documents(spark, [*texts, *texts[:1] * 20, None]), "digest", "spans", "ids"
    )

    join_rows = collect_sorted_by_id(
        decontamination.mark_contamination(docs, benchmark, 4, max_broadcast_bytes=0)
    )
    assert join_rows == collect_sorted_by_id(
        decontamination.mark_contamination(docs, benchmark, 4)
    )
    assert {0, 1, 2} <= {len(row.hit_spans) for row in join_rows}


def test_non_broadcast_benchmark_without_words_matches_nothing(spark):
    docs = documents(spark, ["some words"])
    benchmark = table(spark, BENCHMARK_SCHEMA, [(1, "?!")])
    clean_df = decontamination.drop_contaminated(docs, benchmark, max_broadcast_bytes=0)
    assert clean_df.collect() == docs.collect()


def test_removes_contaminated_documents_or_spans(spark):
    benchmark = table(spark, BENCHMARK_SCHEMA, [(1, "What is two plus two?")])
    rows = [
        (0, "Ö! WHAT is two, plus two? Four. what is two plus two"),
        (1, "two plus two"),
        (None, None),
    ]
    docs = with_conflicting_columns(
        table(spark, "doc_id bigint, text string", rows), "contaminated"
    )

    clean_df = decontamination.drop_contaminated(docs, benchmark)
    assert collect_sorted_by_id(clean_df) == collect_sorted_by_id(docs)[1:]
    redacted_df = decontamination.cut_contaminated_spans(docs, benchmark)
    assert [row.text for row in collect_sorted_by_id(redacted_df)] == [
        "Ö! ? Four. ",
        "two plus two",
        None,
    ]
    assert redacted_df.columns == clean_df.columns == docs.columns


def test_removes_all_spans_from_long_text(spark):
    docs = documents(spark, ["Öl, red fox. " * 100_000, "red fox"])
    redacted_df = decontamination.cut_contaminated_spans(
        docs, table(spark, BENCHMARK_SCHEMA, [(1, "red fox")])
    )
    assert [row.text for row in collect_sorted_by_id(redacted_df)] == [
        "Öl, . " * 100_000,
        "",
    ]


def test_empty_tables(spark):
    empty_benchmark = table(spark, BENCHMARK_SCHEMA, [])
    docs = documents(spark, ["some words"])
    marked_df = decontamination.mark_contamination(docs, empty_benchmark)
    assert marked_df.select("n_words", "n_hit", "contaminated").collect() == [
        (2, 0, False)
    ]
    assert (
        decontamination.drop_contaminated(
            documents(spark, []), empty_benchmark
        ).collect()
        == []
    )
