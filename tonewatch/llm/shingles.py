"""Executor-side near-duplicate detection: sketch texts and link similar ones within a block."""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tonewatch.llm import set_sketch
from tonewatch.llm.arrays import (
    TextBatch,
    WordWindows,
    WordBatch,
    alphabet,
    to_binary_array,
    distinct_per_group,
    to_list_array,
    sizes_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
)

_WORD_BYTES = alphabet(rb"[^\x20\x09-\x0d]")
_FINGERPRINT_BYTES = 16
# A shingle gets a bit-matrix column if it occurs in at least this share and count of a block's texts.
_COMMON_SHARE, _COMMON_COUNT = 1 / 32, 8


@dataclass(frozen=True)
class ShingleSimilarity:
    """Link texts whose shingle sets have a Jaccard similarity of at least ``percent``.

    Texts are split into words on whitespace, with A-Z lowercased. A shingle is ``shingle_words``
    consecutive words, or all the words of a shorter text.
    """

    percent: int = 75
    shingle_words: int = 5

    @property
    def band_width(self) -> int:
        """The number of registers per LSH band."""
        return set_sketch.band_width(self.percent / 100)

    def sketch(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Return each shingle set's size, fingerprint (shared only by equal sets) and registers."""
        shingles = self._shingles(texts)
        hashes, offsets = distinct_per_group(shingles.hashes(), shingles.offsets)
        fingerprints = [
            hashlib.sha256(hashes[start:end]).digest()[:_FINGERPRINT_BYTES]
            for start, end in zip(offsets.tolist(), offsets[1:].tolist())
        ]
        sketches = set_sketch.sketch_sets(hashes, offsets).view(np.uint8)
        packed_registers = to_binary_array(
            sketches.ravel(), np.arange(len(texts) + 1) * sketches.shape[1]
        )
        return np.diff(offsets), pa.array(fingerprints, pa.binary()), packed_registers

    def link(self, block: pa.Table) -> pa.Table:
        """Merge the components that are connected by similar texts within a block.

        The block has ``component``, ``text`` and ``registers`` columns. A pair is verified on its
        full shingle sets if it is not yet connected, shares a band and has a plausible similarity
        estimate. Instead of pairs, the result maps each merged component to the smallest component
        ID it was merged with.
        """
        initial_components = block["component"].to_numpy()
        sketches = _unpack_registers(block["registers"].combine_chunks())
        keys = set_sketch.band_keys(sketches, self.band_width)
        shingle_sets = _ExactShingleSets(self._shingles(block["text"].combine_chunks()))
        min_estimate = set_sketch.min_plausible_estimate(self.percent / 100)

        components = initial_components.copy()
        for i in range(len(block) - 1):
            candidates = np.flatnonzero(components[i:] != components[i]) + i
            candidates = shingle_sets.within_bound(i, candidates, self.percent)
            candidates = candidates[(keys[candidates] == keys[i]).any(axis=1)]
            if len(candidates):
                estimates = set_sketch.estimate_jaccard(
                    sketches[i],
                    shingle_sets.sizes[i],
                    sketches[candidates],
                    shingle_sets.sizes[candidates],
                )
                matches = shingle_sets.similar(
                    i, candidates[estimates >= min_estimate], self.percent
                )
                connected_ids = np.unique(components[np.append(matches, i)])
                components[np.isin(components, connected_ids[1:])] = connected_ids[0]
        source_ids, target_ids = np.unique(
            np.array([initial_components, components])[
                :, initial_components != components
            ],
            axis=1,
        )
        return pa.table({"merged": source_ids, "into": target_ids})

    def shingle_hashes(self, texts: pa.Array) -> tuple[pa.Array]:
        """Return the hashes of each text's distinct shingles."""
        shingles = self._shingles(texts)
        hashes, offsets = distinct_per_group(shingles.hashes(), shingles.offsets)
        return (to_list_array(hashes.view(np.int64), offsets),)

    def _shingles(self, texts: pa.Array) -> WordWindows:
        return WordWindows(
            WordBatch(TextBatch(pc.ascii_lower(texts)), _WORD_BYTES), self.shingle_words
        )


class _ExactShingleSets:
    """Non-empty shingle sets, with shingles compared by their words rather than by hash."""

    def __init__(self, shingles: WordWindows):
        self._elements, self._offsets = distinct_per_group(
            shingles.numbers(), shingles.offsets
        )
        self._marked = np.zeros(len(self._elements), bool)
        self.sizes = np.diff(self._offsets)

        doc_freq = np.bincount(self._elements)
        set_ids = offsets_to_group_ids(self._offsets)
        is_common = doc_freq >= max(_COMMON_SHARE * len(self.sizes), _COMMON_COUNT)
        common_mask = is_common[self._elements]
        unique_mask = doc_freq[self._elements] == 1
        bits = np.zeros((len(self.sizes), (is_common.sum() // 64 + 1) * 64), bool)
        bits[
            set_ids[common_mask], is_common.cumsum()[self._elements[common_mask]] - 1
        ] = True
        self._common = np.packbits(bits, axis=1).view(np.uint64)
        self._n_rare = np.bincount(
            set_ids[~common_mask & ~unique_mask], minlength=len(self.sizes)
        )

    def within_bound(
        self, index: int, candidates: np.ndarray, percent: int
    ) -> np.ndarray:
        """Return the candidates that would pass :meth:`similar` if all rare shingles were shared.

        This upper bound costs a few machine words per pair and prunes the many near misses that
        templated texts produce.
        """
        common_overlap = np.bitwise_count(
            self._common[candidates] & self._common[index]
        ).sum(axis=1, dtype=int)
        max_overlap = common_overlap + np.minimum(
            self._n_rare[candidates], self._n_rare[index]
        )
        return self._reaching(index, candidates, max_overlap, percent)

    def similar(self, index: int, candidates: np.ndarray, percent: int) -> np.ndarray:
        """Return the candidates whose Jaccard similarity to set ``index`` is at least ``percent``."""
        query_elements = self._elements[self._offsets[index] : self._offsets[index + 1]]
        sizes = self.sizes[candidates]
        self._marked[query_elements] = True
        is_shared = self._marked[
            self._elements[concat_ranges(self._offsets[candidates], sizes)]
        ]
        self._marked[query_elements] = False
        overlap = np.add.reduceat(
            is_shared, sizes_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return self._reaching(index, candidates, overlap, percent)

    def _reaching(
        self, index: int, candidates: np.ndarray, overlap: np.ndarray, percent: int
    ) -> np.ndarray:
        return candidates[
            100 * overlap
            >= percent * (self.sizes[index] + self.sizes[candidates] - overlap)
        ]


def _unpack_registers(registers: pa.Array) -> np.ndarray:
    return (
        TextBatch(registers).data.view(np.uint16).reshape(-1, set_sketch.NUM_REGISTERS)
    )
