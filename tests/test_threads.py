"""Tests that compare the reply tree operators with a pure Python ancestor traversal."""

import random
from collections import defaultdict

import pytest

from tests.builders import values
from tonewatch.operators.threads import (
    compute_subtree_negativity,
    compute_thread_positions,
)


def build_parent_map() -> dict[str, str | None]:
    """Build parent links with a deep chain, random branches, cycles and a skewed key.

    One comment receives a third of all replies.
    """
    rng = random.Random(4)
    parents = {"chain0": "t3_s", "lost": "t1_missing", "bare": None, "self": "t1_self"}
    parents |= {f"chain{n}": f"t1_chain{n - 1}" for n in range(1, 70)}
    parents |= {f"loop{n}": f"t1_loop{(n + 1) % 4}" for n in range(4)}
    parents |= {f"fan{n}": "t1_chain3" for n in range(100)}
    for n in range(120):
        parents[f"branch{n}"] = f"t1_{rng.choice(list(parents))}"
    return parents


def get_ancestors(parents: dict, comment_id: str) -> list[str] | None:
    """Return the ancestor IDs from parent to root, or None if the path contains a cycle."""
    ancestors = []
    while (parent_id := parents[comment_id] or "").startswith("t1_") and parent_id[
        3:
    ] in parents:
        comment_id = parent_id[3:]
        if comment_id in ancestors:
            return None
        ancestors.append(comment_id)
    return ancestors


def is_negative(comment_id: str) -> bool | None:
    return [True, False, None][sum(comment_id.encode()) % 3]


@pytest.fixture(
    params=[build_parent_map(), {"a": "t3_s"}, {"a": "t1_b", "b": "t1_a"}, {}], ids=len
)
def parents(request):
    return request.param


@pytest.fixture
def comments(spark, parents):
    rows = [
        (comment_id, parent_id, is_negative(comment_id))
        for comment_id, parent_id in parents.items()
    ]
    return spark.createDataFrame(
        rows, "id string, parent_id string, is_negative boolean"
    )


def test_thread_positions(parents, comments):
    def expected_position(comment_id):
        ancestors = get_ancestors(parents, comment_id)
        if ancestors is None:
            return comment_id, None, None, None
        root_id = [comment_id, *ancestors][-1]
        parent_id = parents[root_id] or ""
        return (
            comment_id,
            root_id,
            parent_id[3:] if parent_id.startswith("t3_") else None,
            len(ancestors),
        )

    result_df = compute_thread_positions(comments)
    assert values(result_df, *result_df.columns) == [
        expected_position(comment_id) for comment_id in sorted(parents)
    ]


def test_subtree_negativity(parents, comments):
    descendants = defaultdict(list)
    for comment_id in parents:
        for distance, ancestor in enumerate(
            get_ancestors(parents, comment_id) or [], 1
        ):
            descendants[ancestor].append((distance, bool(is_negative(comment_id))))

    def expected_summary(comment_id):
        distances, negative_flags = zip(*descendants[comment_id])
        rate = sum(negative_flags) / len(negative_flags)
        return (
            comment_id,
            len(negative_flags),
            sum(negative_flags),
            max(distances),
            rate,
            rate >= 0.5,
        )

    result_df = compute_subtree_negativity(comments)
    assert values(result_df, *result_df.columns) == [
        expected_summary(comment_id) for comment_id in sorted(descendants)
    ]
