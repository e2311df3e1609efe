"""Tests for the SetSketch properties that near-duplicate detection relies on."""

import numpy as np
import pytest

from tonewatch.llm import set_sketch
from tonewatch.llm.arrays import sizes_to_offsets


def sketch(*sets) -> np.ndarray:
    elements = np.concatenate([np.array(values, np.uint64) for values in sets])
    return set_sketch.sketch_sets(
        elements, sizes_to_offsets([len(values) for values in sets])
    )


def test_sketch_is_independent_of_batching():
    sets = [[7], range(40), [], range(30_000)]
    assert (sketch(*sets) == np.vstack([sketch(values) for values in sets])).all()


def test_merged_sketches_equal_sketch_of_union():
    merged = set_sketch.merge_sketches(sketch(range(0, 60), range(50, 900), [], [5000]))
    assert (merged == sketch([*range(900), 5000])[0]).all()


@pytest.mark.parametrize(
    ("n_shared", "n_own", "n_other"), [(3, 1, 0), (300, 50, 50), (50, 20, 900)]
)
def test_jaccard_estimates_are_unbiased(n_shared, n_own, n_other):
    union_size = n_shared + n_own + n_other
    estimates = []
    for start in range(0, 100 * union_size, union_size):
        left = range(start, start + n_own + n_shared)
        right = range(start + n_own, start + union_size)
        sketches = sketch(left, right)
        estimates += [
            *set_sketch.estimate_jaccard(
                sketches[0], len(left), sketches[1:], len(right)
            )
        ]
    assert np.mean(estimates) == pytest.approx(n_shared / union_size, abs=0.015)
    assert min(estimates) > set_sketch.min_plausible_estimate(n_shared / union_size)


def test_band_keys_collide_for_threshold_pairs_but_not_disjoint_sets():
    starts = range(0, 200_000, 100)
    left, right = (
        sketch(*(range(s + shift, s + shift + 70) for s in starts)) for shift in (0, 10)
    )
    left, right = (
        set_sketch.band_keys(sketches, set_sketch.band_width(0.75))
        for sketches in (left, right)
    )
    assert (left == right).any(axis=1).all()
    assert (left == right).mean() == pytest.approx(0.75**5, abs=0.01)
    assert len(np.unique(left)) == left.size
