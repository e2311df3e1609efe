"""Sketches based on Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog" (2021).

Each set element generates an exponentially distributed value for every register. A register stores
the minimum, quantized to a power of ``BASE``. As with MinHash, the probability that two sets agree
in a register approximates their Jaccard similarity, but a register takes only two bytes.
"""

import math

import numpy as np

from tonewatch.llm.arrays import GOLDEN_GAMMA, mix64, offsets_to_group_ids

NUM_REGISTERS = 240
REGISTER_BYTES = 2
BASE = 1.001

_EXPONENTIAL_RATE = 20
_MAX_REGISTER_VALUE = np.iinfo(np.uint16).max
# Probability that a pair exactly at the threshold shares no band; far lower for more similar pairs.
_MISS_PROBABILITY = 1e-5
_STANDARD_ERRORS = 5
_MIN_POINTS_PER_ROUND = 2**13


def sketch_sets(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the registers for each set of 64-bit hashes. An empty set yields all zeros.

    Each element generates ascending points with exponential spacings, each assigned to a random
    register. It stops once it exceeds all of its set's register minima, so a large set costs about
    one point per element.
    """
    minima = np.full((len(offsets) - 1, NUM_REGISTERS), np.inf)
    states = mix64(elements)
    set_ids = offsets_to_group_ids(offsets)
    last_points = np.zeros(len(states))
    while len(states):
        steps = (
            np.arange(1, _MIN_POINTS_PER_ROUND // len(states) + 2, dtype=np.uint64)
            * GOLDEN_GAMMA
        )
        random_bits = mix64(steps[:, None] + states)
        spacings = -np.log(((random_bits >> 24).view(np.int64) + 0.5) / 2**40)
        spacings[0] += last_points
        points = spacings.cumsum(axis=0)
        register_ids = (random_bits.view(np.int64) & (2**24 - 1)) * NUM_REGISTERS >> 24
        np.minimum.at(
            minima.ravel(),
            (set_ids * NUM_REGISTERS + register_ids).ravel(),
            points.ravel(),
        )

        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
        states = states[active] + steps[-1]
        set_ids = set_ids[active]
        last_points = points[-1][active]
    levels = np.floor(
        1 - np.log(minima / (NUM_REGISTERS * _EXPONENTIAL_RATE)) / math.log(BASE)
    )
    return levels.clip(0, _MAX_REGISTER_VALUE).astype(np.uint16)


def merge_sketches(sketches: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of the sets, identical to sketching the union directly."""
    return sketches.max(axis=0)


def band_width(threshold: float) -> int:
    """Return the most registers per LSH band that keep misses at ``threshold`` negligible."""
    valid_widths = (
        width
        for width in range(1, NUM_REGISTERS + 1)
        if (1 - threshold**width) ** (NUM_REGISTERS // width) <= _MISS_PROBABILITY
    )
    return max(valid_widths, default=1)


def band_keys(sketches: np.ndarray, width: int) -> np.ndarray:
    """Return each sketch's LSH keys by hashing every band's index and register values."""
    n_bands = NUM_REGISTERS // width
    keys = mix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for offset in range(width):
        keys = mix64(keys + sketches[:, offset : n_bands * width : width])
    return keys.view(np.int64)


def estimate_jaccard(
    sketch: np.ndarray, size: int, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Return maximum-likelihood estimates of the Jaccard similarity between one set and others.

    The likelihood is based on the counts of greater, smaller and equal registers, given the sizes
    of both sets. For a base close to 1, its maximum has a closed form.
    """
    n_greater = (sketch > other_sketches).sum(axis=1)
    n_less = (sketch < other_sketches).sum(axis=1)
    u = size / (size + other_sizes)
    v = 1 - u
    u_term = u**2 * (NUM_REGISTERS - n_greater)
    v_term = v**2 * (NUM_REGISTERS - n_less)
    root = np.sqrt((u_term - v_term) ** 2 + 4 * n_greater * n_less * (u * v) ** 2)
    return (u_term + v_term - root) / (2 * NUM_REGISTERS * u * v)


def min_plausible_estimate(threshold: float) -> float:
    """Return the estimate below which a pair's true similarity is almost surely under ``threshold``."""
    standard_error = math.sqrt(threshold * (1 - threshold) / NUM_REGISTERS)
    return threshold - _STANDARD_ERRORS * (standard_error + 1 / NUM_REGISTERS)
