"""Tests that block partitioning co-locates every candidate pair."""

import random
from collections import defaultdict
from itertools import combinations

from tests.llm.corpus import table
from tonewatch.llm.seating import (
    BlockPartitioner,
    assign_candidate_groups,
    prune_by_length,
)

MEMBERS_SCHEMA = "bucket bigint, doc_id bigint, component bigint, in_flux boolean"


def pairs_within_groups(rows) -> set[tuple[int, int]]:
    groups = defaultdict(set)
    for group, doc_id, *_ in rows:
        groups[group].add(doc_id)
    return {pair for ids in groups.values() for pair in combinations(sorted(ids), 2)}


def test_blocks_cover_same_bucket_cross_component_pairs_within_length_bounds(spark):
    rng, ids = random.Random(15), range(200)
    components = [rng.choice([100, 100, 101, i]) if i > 101 else i for i in ids]
    lengths = [rng.randint(90, 110) for _ in ids]
    max_match_lengths = [rng.randint(70, 115) for _ in ids]
    rows = [
        (bucket, i, components[i], False)
        for i in ids
        for bucket in (rng.randrange(3), rng.randrange(3, 100))
    ]
    assignments = assign_candidate_groups(table(spark, MEMBERS_SCHEMA, rows))
    text_sizes = table(
        spark, "doc_id bigint, size double", [(i, 0.03 + 0.2 * (i % 2)) for i in ids]
    )
    length_bounds = table(
        spark,
        "doc_id bigint, n_shingles bigint, reach bigint",
        zip(ids, lengths, max_match_lengths),
    )

    def get_colocated_pairs(assignments) -> set[tuple[int, int]]:
        return pairs_within_groups(
            BlockPartitioner(assignments, text_sizes)
            .all_blocks()
            .select("block", "doc_id")
            .collect()
        )

    candidate_pairs = {
        (i, j) for i, j in pairs_within_groups(rows) if components[i] != components[j]
    }
    assert candidate_pairs <= get_colocated_pairs(assignments)
    pairs_within_bounds = {
        (i, j)
        for i, j in candidate_pairs
        if lengths[i] <= max_match_lengths[j] and lengths[j] <= max_match_lengths[i]
    }
    assert (
        pairs_within_bounds
        <= get_colocated_pairs(prune_by_length(assignments, length_bounds))
        & candidate_pairs
        < candidate_pairs
    )
