"""Tests for near-duplicate grouping, checked against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_words,
    table,
    with_conflicting_columns,
)
from tonewatch.llm import frames, near_dedup
from tonewatch.llm.components import connected_components
from tonewatch.llm.seating import BlockPartitioner


def get_shingles(text: str | None) -> set:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_near_dedup(texts: list) -> list[tuple]:
    shingle_sets, components = [get_shingles(text) for text in texts], list(
        range(len(texts))
    )
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        n_shared = len(left & right)
        if n_shared and 100 * n_shared >= 75 * (len(left) + len(right) - n_shared):
            low, high = sorted([components[i], components[j]])
            components = [low if root == high else root for root in components]
    return [
        (i, len(shingle_sets[i]), root, root == i) for i, root in enumerate(components)
    ]


def edited(words: list[str], rng: random.Random, n_edits: int) -> str:
    edit_positions = rng.sample(range(len(words)), n_edits)
    return " ".join(
        f"w{rng.random()}" if i in edit_positions else word
        for i, word in enumerate(words)
    )


def test_edge_case_texts_and_threshold_pairs_match_brute_force(spark):
    rng = random.Random(3)
    chain_words = generate_words(rng, 200)
    long_words = generate_words(rng, 60_000)
    numbered_words = [f"n{i}" for i in range(104)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A  b\tC",
        "a b c\n",
        "a b",
        "É b c",
        "é b c",
        "ab c",
    ]
    texts += [
        " ".join(numbered_words),
        " ".join(numbered_words[:79]),
        " ".join(numbered_words[26:]),
    ]
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 140, 7)]
    texts += [
        "la " * 5,
        "la " * 900,
        edited(long_words, rng, 0),
        edited(long_words, rng, 500),
    ]
    rng.shuffle(texts)
    docs = with_conflicting_columns(
        documents(spark, texts), "kept", "fingerprint", "component"
    )
    assert collect_sorted_by_id(
        near_dedup.find_near_duplicate_groups(docs)
    ) == brute_force_near_dedup(texts)


def test_oversized_buckets_match_brute_force(spark, monkeypatch):
    """Tiny blocks force random rounds, pruning and all-pairs comparison, with broadcast disabled."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_IDS", 0)
    rng = random.Random(4)
    original = generate_words(rng, 100)
    passage = generate_words(rng, 60)
    texts = [edited(original, rng, rng.randint(0, 5)) for _ in range(300)]
    texts += [
        " ".join(passage + generate_words(rng, rng.randint(8, 30))) for _ in range(150)
    ]
    # These shorter texts link documents that have too many unique shingles to match any other text.
    texts += [" ".join(passage), " ".join(original[:85])]
    rng.shuffle(texts)
    groups = near_dedup.find_near_duplicate_groups(
        documents(spark, texts), block_bytes=40_000
    )
    assert collect_sorted_by_id(groups) == brute_force_near_dedup(texts)


def test_duplicates_similar_only_to_original_merge_at_linear_cost(spark, monkeypatch):
    costs = []
    original_all_blocks = BlockPartitioner.all_blocks

    def spy_all_blocks(partitioner):
        costs.append(partitioner.cost)
        return original_all_blocks(partitioner)

    monkeypatch.setattr(BlockPartitioner, "all_blocks", spy_all_blocks)
    rng = random.Random(6)
    original = generate_words(rng, 120)
    texts = [edited(original, rng, 6), *(edited(original, rng, 3) for _ in range(400))]
    texts.append(" ".join(original))
    groups = near_dedup.find_near_duplicate_groups(
        documents(spark, texts), block_bytes=40_000
    )
    assert collect_sorted_by_id(groups) == brute_force_near_dedup(texts)
    n_blocks = sum(len(text) + 1024 for text in texts) / 40_000
    assert costs[0] < 2 * n_blocks


def test_drop_near_duplicates_keeps_group_representatives_unchanged(spark):
    rows = [(1, "same text"), (1, "same text"), (2, "Same  text"), (3, None), (4, None)]
    rows += [
        (5, "first of two"),
        (5, "second of two"),
        (6, "second of two"),
        (None, "same text"),
    ]
    docs = with_conflicting_columns(
        table(spark, "doc_id int, text string", rows), "kept"
    )
    expected = [row for row in collect_sorted_by_id(docs) if row.doc_id not in (2, 6)]
    assert sorted(near_dedup.drop_near_duplicates(docs).collect(), key=repr) == sorted(
        expected, key=repr
    )


def test_empty_input_returns_no_rows(spark):
    assert near_dedup.find_near_duplicate_groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize("shuffled", [False, True])
def test_long_chain_forms_one_connected_component(spark, shuffled):
    nodes = random.Random(5).sample(range(40), 40) if shuffled else list(range(40))
    edges = [*zip(nodes, nodes[1:]), (50, 50), (None, 51), (61, 60), (60, 61)]
    roots = connected_components(table(spark, "a bigint, b bigint", edges))
    assert dict(roots.collect()) == {**dict.fromkeys(range(1, 40), 0), 61: 60}
